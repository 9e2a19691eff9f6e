-- uses: enriched_subscriptions
SELECT start_date AS calendar_date, channel, sub_channel, channel_detail, geonetwork_country, initial_plan,
       coupon_type_first_invoice, has_paying_subscription,
       CAST(sum(CASE WHEN is_first_subscription THEN 1 END) AS BIGINT) AS first_subs,
       CAST(sum(CASE WHEN NOT is_first_subscription THEN 1 END) AS BIGINT) AS return_subs,
       CAST(count(*) AS BIGINT) AS total_subs,
       CAST(sum(CASE WHEN is_first_subscription AND initial_plan LIKE '%_annual' THEN 1 END) AS BIGINT) AS first_subs_annual,
       CAST(sum(CASE WHEN NOT is_first_subscription AND initial_plan LIKE '%_annual' THEN 1 END) AS BIGINT) AS return_subs_annual,
       CAST(sum(CASE WHEN initial_plan LIKE '%_annual' THEN 1 END) AS BIGINT) AS total_subs_annual
FROM enriched_subscriptions
WHERE plan_change = false AND start_date >= DATE '2019-01-01' AND start_date < DATE '2022-06-15'
GROUP BY ALL
