-- uses: first_coupon
SELECT s.dim_subscription_key,
       CASE WHEN s.subscription_started_on_trial
                 AND CAST(s.subscription_start_date AS DATE) >= DATE '2021-02-08'
                 AND s.subscription_platform = 'recurly' THEN 'free trial'
            ELSE coalesce(f.coupon_type, 'no coupon') END AS coupon_type_first_invoice
FROM subscription_dim s
LEFT JOIN first_coupon f ON s.dim_subscription_key = f.dim_subscription_key
