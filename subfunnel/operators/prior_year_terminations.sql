-- uses: enriched_subscriptions
SELECT CASE WHEN subscription_platform = 'braintree' THEN 'braintree' ELSE 'other' END AS platform_group,
       CAST(termination_date + INTERVAL 1 YEAR AS DATE) AS calendar_date, channel, sub_channel, channel_detail, geonetwork_country, initial_plan,
       coupon_type_first_invoice, has_paying_subscription,
       CAST(count(*) AS BIGINT) AS terminations_ly
FROM enriched_subscriptions
WHERE (subscription_platform = 'braintree'
       OR (is_latest_in_contract AND subscription_platform IS NOT NULL))
  AND termination_date >= DATE '2020-01-01' AND termination_date < DATE '2021-12-17'
GROUP BY ALL
