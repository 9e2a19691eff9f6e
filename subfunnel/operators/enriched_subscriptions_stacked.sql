-- uses: acquisition_offer, paying_status, subscription_anchor_date
WITH kept AS (
    SELECT * FROM subscription_dim
    WHERE CAST(subscription_start_date AS DATE) < (SELECT max_date FROM subscription_anchor_date)
)
SELECT k.dim_subscription_key, k.dim_channel_key, k.recurly_subscription_id, k.subscription_platform,
       g.country AS geonetwork_country, k.initial_plan, o.coupon_type_first_invoice,
       p.has_paying_subscription,
       CAST(k.subscription_start_date AS DATE) AS start_date,
       CAST(k.termination_date AS DATE) AS termination_date,
       CAST(k.first_successful_payment_date_aet AS DATE) AS payment_date,
       CAST(k.first_successful_non_trivial_payment_date_aet AS DATE) AS non_trivial_payment_date,
       k.plan_change, k.is_first_subscription,
       CAST(row_number() OVER (PARTITION BY k.recurly_subscription_id
                               ORDER BY k.subscription_start_date DESC NULLS FIRST,
                                        k.dim_subscription_key DESC) AS BIGINT) AS contract_rank
FROM kept k
LEFT JOIN geo_network g ON k.dim_geo_network_key = g.dim_geo_network_key
JOIN acquisition_offer o ON k.dim_subscription_key = o.dim_subscription_key
JOIN paying_status p ON k.dim_subscription_key = p.dim_subscription_key
