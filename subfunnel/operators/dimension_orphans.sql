SELECT 'channel' AS dimension, s.dim_channel_key AS orphan_key, CAST(count(*) AS BIGINT) AS rows,
       min(CAST(s.subscription_start_date AS DATE)) AS first_date,
       max(CAST(s.subscription_start_date AS DATE)) AS last_date
FROM subscription_dim s
WHERE NOT EXISTS (SELECT 1 FROM channel_dim c WHERE c.dim_channel_key = s.dim_channel_key)
GROUP BY s.dim_channel_key
UNION ALL
SELECT 'geo', s.dim_geo_network_key, CAST(count(*) AS BIGINT),
       min(CAST(s.subscription_start_date AS DATE)), max(CAST(s.subscription_start_date AS DATE))
FROM subscription_dim s
WHERE NOT EXISTS (SELECT 1 FROM geo_network g WHERE g.dim_geo_network_key = s.dim_geo_network_key)
GROUP BY s.dim_geo_network_key
UNION ALL
SELECT 'coupon', t.dim_coupon_key, CAST(count(*) AS BIGINT),
       min(CASE WHEN t.dim_date_key BETWEEN 10000101 AND 99991231 THEN try_strptime(CAST(t.dim_date_key AS VARCHAR), '%Y%m%d')::DATE END),
       max(CASE WHEN t.dim_date_key BETWEEN 10000101 AND 99991231 THEN try_strptime(CAST(t.dim_date_key AS VARCHAR), '%Y%m%d')::DATE END)
FROM subscription_transactions t
WHERE t.dim_coupon_key > 0
  AND NOT EXISTS (SELECT 1 FROM coupon_dim c WHERE c.dim_coupon_key = t.dim_coupon_key)
GROUP BY t.dim_coupon_key
