-- uses: enriched_subscriptions
SELECT CAST(non_trivial_payment_date + INTERVAL 1 YEAR AS DATE) AS calendar_date, channel, sub_channel, channel_detail, geonetwork_country, initial_plan,
       coupon_type_first_invoice, has_paying_subscription,
       CAST(sum(CASE WHEN is_first_subscription THEN 1 END) AS BIGINT) AS first_subs_payment_ly,
       CAST(sum(CASE WHEN NOT is_first_subscription THEN 1 END) AS BIGINT) AS return_subs_payment_ly,
       CAST(count(*) AS BIGINT) AS total_subs_payment_ly,
       CAST(sum(CASE WHEN is_first_subscription AND initial_plan LIKE '%_annual' THEN 1 END) AS BIGINT) AS first_subs_annual_payment_ly,
       CAST(sum(CASE WHEN NOT is_first_subscription AND initial_plan LIKE '%_annual' THEN 1 END) AS BIGINT) AS return_subs_annual_payment_ly,
       CAST(sum(CASE WHEN initial_plan LIKE '%_annual' THEN 1 END) AS BIGINT) AS total_subs_annual_payment_ly
FROM enriched_subscriptions
WHERE plan_change = false AND start_date >= DATE '2020-01-01' AND start_date <= DATE '2021-12-17'
GROUP BY ALL
