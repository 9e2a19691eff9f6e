WITH days AS (
    SELECT unnest(generate_series(DATE '2019-01-01', DATE '2022-06-14', INTERVAL 1 DAY))::DATE AS calendar_date
),
counted AS (
    SELECT calendar_date, arg_max(s, (subscription_start_date, dim_subscription_key)) AS r
    FROM days
    JOIN subscription_dim s ON s.subscription_start_date::DATE <= calendar_date
        AND (s.termination_date IS NULL OR s.termination_date::DATE > calendar_date)
    GROUP BY calendar_date, coalesce('c' || recurly_subscription_id, 'r' || dim_subscription_key)
)
SELECT calendar_date, channel, country AS geonetwork_country, r.initial_plan AS initial_plan, count(*) AS active_subs,
    count(*) FILTER (r.first_successful_non_trivial_payment_date_aet::DATE <= calendar_date) AS paying_subs
FROM counted
JOIN channel_dim c ON c.dim_channel_key = r.dim_channel_key
JOIN geo_network g ON g.dim_geo_network_key = r.dim_geo_network_key
GROUP BY ALL
