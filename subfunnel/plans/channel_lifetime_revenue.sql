WITH records AS (
    SELECT *, coalesce('c' || recurly_subscription_id, 'r' || dim_subscription_key) AS subscription
    FROM subscription_dim
),
cohorts AS (
    SELECT subscription, date_trunc('month', o.subscription_start_date)::DATE AS start_month, channel
    FROM (
        SELECT subscription, arg_min(records, (subscription_start_date, dim_subscription_key)) AS o
        FROM records GROUP BY subscription
    )
    JOIN channel_dim c ON c.dim_channel_key = o.dim_channel_key
    WHERE o.subscription_start_date >= DATE '2019-01-01' AND o.subscription_start_date < DATE '2022-06-15'
),
grid AS (
    SELECT start_month, channel, count(*) AS subscriptions,
        unnest(range(date_diff('month', start_month, DATE '2022-06-01') + 1))::INTEGER AS month_number
    FROM cohorts GROUP BY start_month, channel
),
paid AS (
    SELECT start_month, channel, date_diff('month', start_month, month)::INTEGER AS month_number, sum(amount_usd) AS usd
    FROM (
        SELECT *, date_trunc('month', try_strptime(dim_date_key::VARCHAR, '%Y%m%d'))::DATE AS month
        FROM subscription_transactions WHERE dim_date_key < 20220615
    )
    JOIN records USING (dim_subscription_key)
    JOIN cohorts USING (subscription)
    WHERE month >= start_month
    GROUP BY ALL
)
SELECT g.start_month, g.channel, g.month_number, g.subscriptions,
    coalesce(usd, 0)::DECIMAL(22, 2) AS revenue_usd,
    (sum(coalesce(usd, 0)) OVER so_far)::DECIMAL(22, 2) AS cumulative_usd,
    (sum(coalesce(usd, 0)) OVER so_far)::DOUBLE / g.subscriptions AS usd_per_subscription
FROM grid g
LEFT JOIN paid p ON p.start_month = g.start_month AND p.channel IS NOT DISTINCT FROM g.channel
    AND p.month_number = g.month_number
WINDOW so_far AS (PARTITION BY g.start_month, g.channel ORDER BY g.month_number)
