-- Declared input columns and their stored types.
WITH declared(table_name, column_name, data_type) AS (VALUES
    ('web_sessions', 'sessionid', 'VARCHAR'),
    ('web_sessions', 'fullvisitorid', 'VARCHAR'),
    ('web_sessions', 'visitid', 'BIGINT'),
    ('web_sessions', 'date_aest', 'TIMESTAMP'),
    ('web_sessions', 'date', 'INTEGER'),
    ('web_sessions', 'geonetwork_country', 'VARCHAR'),
    ('web_sessions', 'pageviews', 'INTEGER'),
    ('session_channel', 'sessionid', 'VARCHAR'),
    ('session_channel', 'channel', 'VARCHAR'),
    ('session_channel', 'sub_channel', 'VARCHAR'),
    ('session_channel', 'channel_detail', 'VARCHAR'),
    ('user_signups', 'dim_user_key', 'BIGINT'),
    ('user_signups', 'sessionid', 'VARCHAR'),
    ('user_signups', 'signup_date', 'TIMESTAMP'),
    ('user_signups', 'signup_source', 'VARCHAR'),
    ('subscription_dim', 'dim_subscription_key', 'BIGINT'),
    ('subscription_dim', 'dim_user_key', 'BIGINT'),
    ('subscription_dim', 'recurly_subscription_id', 'VARCHAR'),
    ('subscription_dim', 'subscription_platform', 'VARCHAR'),
    ('subscription_dim', 'initial_plan', 'VARCHAR'),
    ('subscription_dim', 'dim_channel_key', 'BIGINT'),
    ('subscription_dim', 'dim_geo_network_key', 'BIGINT'),
    ('subscription_dim', 'subscription_start_date', 'TIMESTAMP'),
    ('subscription_dim', 'termination_date', 'TIMESTAMP'),
    ('subscription_dim', 'first_successful_payment_date_aet', 'TIMESTAMP'),
    ('subscription_dim', 'first_successful_non_trivial_payment_date_aet', 'TIMESTAMP'),
    ('subscription_dim', 'subscription_started_on_trial', 'BOOLEAN'),
    ('subscription_dim', 'plan_change', 'BOOLEAN'),
    ('subscription_dim', 'is_first_subscription', 'BOOLEAN'),
    ('subscription_transactions', 'transaction_key', 'BIGINT'),
    ('subscription_transactions', 'dim_subscription_key', 'BIGINT'),
    ('subscription_transactions', 'dim_coupon_key', 'BIGINT'),
    ('subscription_transactions', 'dim_date_key', 'INTEGER'),
    ('subscription_transactions', 'transaction_type', 'VARCHAR'),
    ('subscription_transactions', 'amount_usd', 'DECIMAL(12,2)'),
    ('coupon_dim', 'dim_coupon_key', 'BIGINT'),
    ('coupon_dim', 'name', 'VARCHAR'),
    ('coupon_dim', 'discount_percent', 'DECIMAL(5,2)'),
    ('coupon_dim', 'coupon_code', 'VARCHAR'),
    ('channel_dim', 'dim_channel_key', 'BIGINT'),
    ('channel_dim', 'channel', 'VARCHAR'),
    ('channel_dim', 'sub_channel', 'VARCHAR'),
    ('channel_dim', 'channel_detail', 'VARCHAR'),
    ('geo_network', 'dim_geo_network_key', 'BIGINT'),
    ('geo_network', 'country', 'VARCHAR'),
    ('geo_network', 'continent', 'VARCHAR')
),
actual AS (SELECT table_name, column_name, data_type FROM information_schema.columns)
SELECT CAST(table_name AS VARCHAR) AS table_name, CAST(check_name AS VARCHAR) AS check_name,
       CAST(rows_checked AS BIGINT) AS rows_checked, CAST(failing AS BIGINT) AS failing
FROM (
SELECT 'web_sessions', 'schema', (SELECT count(*) FROM declared WHERE table_name = 'web_sessions'),
       (SELECT count(*) FROM declared d LEFT JOIN actual a ON a.table_name = d.table_name AND a.column_name = d.column_name AND a.data_type = d.data_type WHERE d.table_name = 'web_sessions' AND a.column_name IS NULL)
UNION ALL
SELECT 'web_sessions', 'null_first_column', count(*), count(*) FILTER (WHERE sessionid IS NULL) FROM web_sessions
UNION ALL
SELECT 'session_channel', 'schema', (SELECT count(*) FROM declared WHERE table_name = 'session_channel'),
       (SELECT count(*) FROM declared d LEFT JOIN actual a ON a.table_name = d.table_name AND a.column_name = d.column_name AND a.data_type = d.data_type WHERE d.table_name = 'session_channel' AND a.column_name IS NULL)
UNION ALL
SELECT 'session_channel', 'null_first_column', count(*), count(*) FILTER (WHERE sessionid IS NULL) FROM session_channel
UNION ALL
SELECT 'user_signups', 'schema', (SELECT count(*) FROM declared WHERE table_name = 'user_signups'),
       (SELECT count(*) FROM declared d LEFT JOIN actual a ON a.table_name = d.table_name AND a.column_name = d.column_name AND a.data_type = d.data_type WHERE d.table_name = 'user_signups' AND a.column_name IS NULL)
UNION ALL
SELECT 'user_signups', 'null_first_column', count(*), count(*) FILTER (WHERE dim_user_key IS NULL) FROM user_signups
UNION ALL
SELECT 'subscription_dim', 'schema', (SELECT count(*) FROM declared WHERE table_name = 'subscription_dim'),
       (SELECT count(*) FROM declared d LEFT JOIN actual a ON a.table_name = d.table_name AND a.column_name = d.column_name AND a.data_type = d.data_type WHERE d.table_name = 'subscription_dim' AND a.column_name IS NULL)
UNION ALL
SELECT 'subscription_dim', 'null_first_column', count(*), count(*) FILTER (WHERE dim_subscription_key IS NULL) FROM subscription_dim
UNION ALL
SELECT 'subscription_dim', 'duplicate_key', (SELECT count(*) FROM subscription_dim),
       coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM subscription_dim WHERE dim_subscription_key IS NOT NULL GROUP BY dim_subscription_key HAVING count(*) > 1)), 0)
UNION ALL
SELECT 'subscription_transactions', 'schema', (SELECT count(*) FROM declared WHERE table_name = 'subscription_transactions'),
       (SELECT count(*) FROM declared d LEFT JOIN actual a ON a.table_name = d.table_name AND a.column_name = d.column_name AND a.data_type = d.data_type WHERE d.table_name = 'subscription_transactions' AND a.column_name IS NULL)
UNION ALL
SELECT 'subscription_transactions', 'null_first_column', count(*), count(*) FILTER (WHERE transaction_key IS NULL) FROM subscription_transactions
UNION ALL
SELECT 'subscription_transactions', 'duplicate_key', (SELECT count(*) FROM subscription_transactions),
       coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM subscription_transactions WHERE transaction_key IS NOT NULL GROUP BY transaction_key HAVING count(*) > 1)), 0)
UNION ALL
SELECT 'coupon_dim', 'schema', (SELECT count(*) FROM declared WHERE table_name = 'coupon_dim'),
       (SELECT count(*) FROM declared d LEFT JOIN actual a ON a.table_name = d.table_name AND a.column_name = d.column_name AND a.data_type = d.data_type WHERE d.table_name = 'coupon_dim' AND a.column_name IS NULL)
UNION ALL
SELECT 'coupon_dim', 'null_first_column', count(*), count(*) FILTER (WHERE dim_coupon_key IS NULL) FROM coupon_dim
UNION ALL
SELECT 'coupon_dim', 'duplicate_key', (SELECT count(*) FROM coupon_dim),
       coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM coupon_dim WHERE dim_coupon_key IS NOT NULL GROUP BY dim_coupon_key HAVING count(*) > 1)), 0)
UNION ALL
SELECT 'channel_dim', 'schema', (SELECT count(*) FROM declared WHERE table_name = 'channel_dim'),
       (SELECT count(*) FROM declared d LEFT JOIN actual a ON a.table_name = d.table_name AND a.column_name = d.column_name AND a.data_type = d.data_type WHERE d.table_name = 'channel_dim' AND a.column_name IS NULL)
UNION ALL
SELECT 'channel_dim', 'null_first_column', count(*), count(*) FILTER (WHERE dim_channel_key IS NULL) FROM channel_dim
UNION ALL
SELECT 'channel_dim', 'duplicate_key', (SELECT count(*) FROM channel_dim),
       coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM channel_dim WHERE dim_channel_key IS NOT NULL GROUP BY dim_channel_key HAVING count(*) > 1)), 0)
UNION ALL
SELECT 'geo_network', 'schema', (SELECT count(*) FROM declared WHERE table_name = 'geo_network'),
       (SELECT count(*) FROM declared d LEFT JOIN actual a ON a.table_name = d.table_name AND a.column_name = d.column_name AND a.data_type = d.data_type WHERE d.table_name = 'geo_network' AND a.column_name IS NULL)
UNION ALL
SELECT 'geo_network', 'null_first_column', count(*), count(*) FILTER (WHERE dim_geo_network_key IS NULL) FROM geo_network
UNION ALL
SELECT 'geo_network', 'duplicate_key', (SELECT count(*) FROM geo_network),
       coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM geo_network WHERE dim_geo_network_key IS NOT NULL GROUP BY dim_geo_network_key HAVING count(*) > 1)), 0)
UNION ALL
SELECT 'web_sessions', 'bad_date_key', count(*),
       count(*) FILTER (WHERE NOT ("date" BETWEEN 10000101 AND 99991231) OR "date" IS NULL OR try_strptime(CAST("date" AS VARCHAR), '%Y%m%d') IS NULL) FROM web_sessions
UNION ALL
SELECT 'subscription_transactions', 'bad_date_key', count(*),
       count(*) FILTER (WHERE NOT (dim_date_key BETWEEN 10000101 AND 99991231) OR dim_date_key IS NULL OR try_strptime(CAST(dim_date_key AS VARCHAR), '%Y%m%d') IS NULL) FROM subscription_transactions
UNION ALL
SELECT 'subscription_dim', 'orphan_channel', count(*), count(*) FILTER (WHERE dim_channel_key IS NOT NULL AND dim_channel_key NOT IN (SELECT dim_channel_key FROM channel_dim WHERE dim_channel_key IS NOT NULL)) FROM subscription_dim
UNION ALL
SELECT 'subscription_dim', 'orphan_geo', count(*), count(*) FILTER (WHERE dim_geo_network_key IS NOT NULL AND dim_geo_network_key NOT IN (SELECT dim_geo_network_key FROM geo_network WHERE dim_geo_network_key IS NOT NULL)) FROM subscription_dim
UNION ALL
SELECT 'subscription_transactions', 'orphan_coupon', count(*), count(*) FILTER (WHERE dim_coupon_key > 0 AND dim_coupon_key NOT IN (SELECT dim_coupon_key FROM coupon_dim WHERE dim_coupon_key IS NOT NULL)) FROM subscription_transactions
) AS checks(table_name, check_name, rows_checked, failing)
