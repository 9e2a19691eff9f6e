-- uses: enriched_subscriptions
SELECT termination_date AS calendar_date, channel, sub_channel, channel_detail, geonetwork_country, initial_plan,
       coupon_type_first_invoice, has_paying_subscription,
       CAST(count(*) AS BIGINT) AS terminations
FROM enriched_subscriptions
WHERE is_latest_in_contract AND subscription_platform IS NOT NULL AND subscription_platform <> 'braintree'
  AND termination_date >= DATE '2019-01-01' AND termination_date < DATE '2022-06-15'
GROUP BY ALL
