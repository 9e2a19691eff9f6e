-- uses: classify_coupons
SELECT CASE WHEN t.dim_date_key BETWEEN 10000101 AND 99991231
            THEN try_strptime(CAST(t.dim_date_key AS VARCHAR), '%Y%m%d')::DATE END AS day,
       c.coupon_type,
       CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(DISTINCT t.dim_subscription_key) AS BIGINT) AS subscriptions,
       CAST(sum(t.amount_usd) AS DECIMAL(22, 2)) AS amount_usd
FROM subscription_transactions t
JOIN classify_coupons c ON t.dim_coupon_key = c.dim_coupon_key
WHERE t.dim_coupon_key > 0
GROUP BY ALL
