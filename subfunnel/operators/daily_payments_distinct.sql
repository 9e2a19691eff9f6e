-- uses: enriched_subscriptions_stacked, subscription_anchor_date
SELECT e.non_trivial_payment_date AS calendar_date, ch.channel, ch.sub_channel, ch.channel_detail,
       e.geonetwork_country, e.initial_plan, e.coupon_type_first_invoice, e.has_paying_subscription,
       CAST(count(DISTINCT CASE WHEN is_first_subscription THEN dim_subscription_key END) AS BIGINT) AS first_subs_payment,
       CAST(count(DISTINCT CASE WHEN NOT is_first_subscription THEN dim_subscription_key END) AS BIGINT) AS return_subs_payment,
       CAST(count(DISTINCT dim_subscription_key) AS BIGINT) AS total_subs_payment,
       CAST(count(DISTINCT CASE WHEN is_first_subscription AND initial_plan LIKE '%_annual' THEN dim_subscription_key END) AS BIGINT) AS first_subs_annual_payment,
       CAST(count(DISTINCT CASE WHEN NOT is_first_subscription AND initial_plan LIKE '%_annual' THEN dim_subscription_key END) AS BIGINT) AS return_subs_annual_payment,
       CAST(count(DISTINCT CASE WHEN initial_plan LIKE '%_annual' THEN dim_subscription_key END) AS BIGINT) AS total_subs_annual_payment
FROM enriched_subscriptions_stacked e
LEFT JOIN channel_dim ch ON e.dim_channel_key = ch.dim_channel_key
WHERE e.plan_change = false
  AND e.non_trivial_payment_date >= make_date(CAST(year((SELECT max_date FROM subscription_anchor_date)) - 2 AS BIGINT), 1, 1)
  AND e.non_trivial_payment_date < (SELECT max_date FROM subscription_anchor_date)
GROUP BY ALL
