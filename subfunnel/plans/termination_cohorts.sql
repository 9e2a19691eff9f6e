-- uses: enriched_subscriptions
SELECT CAST(date_trunc('month', start_date) AS DATE) AS start_month, initial_plan,
       CAST(CASE WHEN termination_date < DATE '2022-06-15'
                 THEN (year(termination_date) * 12 + month(termination_date))
                      - (year(start_date) * 12 + month(start_date)) END AS INTEGER) AS months_to_end,
       CAST(count(*) AS BIGINT) AS subscriptions
FROM enriched_subscriptions
WHERE plan_change = false AND start_date < DATE '2022-06-15'
GROUP BY ALL
