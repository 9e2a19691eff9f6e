-- uses: classify_coupons
SELECT t.transaction_key, t.dim_subscription_key, t.dim_coupon_key, t.dim_date_key, c.coupon_type,
       CAST(row_number() OVER (PARTITION BY t.dim_subscription_key
                               ORDER BY t.dim_date_key ASC NULLS LAST, t.dim_coupon_key ASC,
                                        t.transaction_key ASC) AS BIGINT) AS invoice_number
FROM subscription_transactions t
JOIN classify_coupons c ON t.dim_coupon_key = c.dim_coupon_key
WHERE t.dim_coupon_key > 0
