WITH billed AS (
    SELECT dim_subscription_key, min(try_strptime(dim_date_key::VARCHAR, '%Y%m%d')::DATE) AS billed_date
    FROM subscription_transactions WHERE transaction_type = 'charge' AND amount_usd > 1 GROUP BY ALL
)
SELECT coalesce(s.dim_subscription_key, b.dim_subscription_key) AS dim_subscription_key,
       s.first_successful_non_trivial_payment_date_aet::DATE AS recorded_date, billed_date,
       CASE WHEN s.dim_subscription_key IS NULL THEN 'unknown record' WHEN billed_date IS NULL THEN 'not billed'
            WHEN recorded_date IS NULL THEN 'not recorded' ELSE 'other day' END AS finding
FROM subscription_dim s FULL JOIN billed b ON s.dim_subscription_key = b.dim_subscription_key
WHERE s.first_successful_non_trivial_payment_date_aet::DATE IS DISTINCT FROM billed_date
