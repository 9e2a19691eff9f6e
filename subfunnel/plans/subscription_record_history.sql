WITH exports AS (
    SELECT * EXCLUDE (change_key)
    FROM subscription_changes
    QUALIFY row_number() OVER (PARTITION BY dim_subscription_key, exported_at ORDER BY change_key DESC) = 1
),
states AS (
    SELECT *, row(dim_user_key, recurly_subscription_id, subscription_platform, initial_plan, dim_channel_key,
        dim_geo_network_key, subscription_start_date, termination_date, first_successful_payment_date_aet,
        first_successful_non_trivial_payment_date_aet, subscription_started_on_trial, plan_change,
        is_first_subscription) AS state
    FROM exports
),
versions AS (
    SELECT *
    FROM states
    WINDOW by_time AS (PARTITION BY dim_subscription_key ORDER BY exported_at)
    QUALIFY row_number() OVER by_time = 1 OR state IS DISTINCT FROM lag(state) OVER by_time
)
SELECT dim_subscription_key, exported_at AS valid_from,
    lead(exported_at) OVER (PARTITION BY dim_subscription_key ORDER BY exported_at) AS valid_to,
    dim_user_key, recurly_subscription_id, subscription_platform, initial_plan, dim_channel_key,
    dim_geo_network_key, subscription_start_date, termination_date, first_successful_payment_date_aet,
    first_successful_non_trivial_payment_date_aet, subscription_started_on_trial, plan_change, is_first_subscription
FROM versions
