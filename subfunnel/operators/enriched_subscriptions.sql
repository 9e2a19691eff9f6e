-- uses: acquisition_offer, paying_status
WITH ranked AS (
    SELECT *,
           CASE WHEN recurly_subscription_id IS NOT NULL THEN
               row_number() OVER (PARTITION BY recurly_subscription_id
                                  ORDER BY subscription_start_date DESC NULLS FIRST,
                                           dim_subscription_key DESC) = 1
           END AS is_latest_in_contract
    FROM subscription_dim
)
SELECT r.dim_subscription_key, r.recurly_subscription_id, r.subscription_platform,
       ch.channel, ch.sub_channel, ch.channel_detail, g.country AS geonetwork_country,
       r.initial_plan, o.coupon_type_first_invoice, p.has_paying_subscription,
       CAST(r.subscription_start_date AS DATE) AS start_date,
       CAST(r.termination_date AS DATE) AS termination_date,
       CAST(r.first_successful_payment_date_aet AS DATE) AS payment_date,
       CAST(r.first_successful_non_trivial_payment_date_aet AS DATE) AS non_trivial_payment_date,
       r.plan_change, r.is_first_subscription, r.is_latest_in_contract
FROM ranked r
JOIN channel_dim ch ON r.dim_channel_key = ch.dim_channel_key
JOIN geo_network g ON r.dim_geo_network_key = g.dim_geo_network_key
JOIN acquisition_offer o ON r.dim_subscription_key = o.dim_subscription_key
JOIN paying_status p ON r.dim_subscription_key = p.dim_subscription_key
