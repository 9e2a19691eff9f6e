-- uses: enriched_subscriptions_stacked
SELECT CASE WHEN e.subscription_platform = 'braintree' THEN 'braintree' ELSE 'other' END AS platform_group,
       e.termination_date AS calendar_date, ch.channel, ch.sub_channel, ch.channel_detail,
       e.geonetwork_country, e.initial_plan, e.coupon_type_first_invoice, e.has_paying_subscription,
       CAST(count(*) AS BIGINT) AS terminations
FROM enriched_subscriptions_stacked e
JOIN channel_dim ch ON e.dim_channel_key = ch.dim_channel_key
WHERE (e.subscription_platform = 'braintree'
       OR (e.contract_rank = 1 AND e.subscription_platform IS NOT NULL))
  AND e.termination_date >= DATE '2020-01-01' AND e.termination_date < DATE '2022-06-15'
GROUP BY ALL
