-- Coupon type of every coupon row: first rule that holds.
SELECT dim_coupon_key,
       CASE WHEN discount_percent = 100 THEN 'full free'
            WHEN lower(name) LIKE '%free%' THEN 'full free'
            WHEN dim_coupon_key = 0 THEN 'no coupon'
            ELSE 'partial free' END AS coupon_type
FROM coupon_dim
