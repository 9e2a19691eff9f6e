SELECT dim_subscription_key,
       CASE WHEN first_successful_non_trivial_payment_date_aet IS NOT NULL THEN 'paying sub >$1'
            WHEN first_successful_payment_date_aet IS NOT NULL THEN 'paying sub $1 coupon or less'
            ELSE 'on free trial/free coupon' END AS has_paying_subscription
FROM subscription_dim
