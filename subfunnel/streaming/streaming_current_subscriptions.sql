SELECT dim_subscription_key, exported_at, * EXCLUDE (change_key, exported_at, dim_subscription_key)
FROM subscription_changes
QUALIFY row_number() OVER (PARTITION BY dim_subscription_key ORDER BY exported_at DESC, change_key DESC) = 1
