-- uses: enriched_subscriptions
SELECT CAST(date_trunc('month', e.start_date) AS DATE) AS start_month, e.channel,
       CAST(count(*) AS BIGINT) AS trials,
       CAST(count(*) FILTER (WHERE e.non_trivial_payment_date < DATE '2022-06-15') AS BIGINT) AS converted,
       CAST(count(*) FILTER (WHERE e.non_trivial_payment_date < DATE '2022-06-15'
                             AND e.non_trivial_payment_date <= e.start_date + 30) AS BIGINT) AS converted_30d
FROM enriched_subscriptions e
JOIN subscription_dim s ON e.dim_subscription_key = s.dim_subscription_key
WHERE s.subscription_started_on_trial AND e.plan_change = false AND e.start_date < DATE '2022-06-15'
GROUP BY ALL
