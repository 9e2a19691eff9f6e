WITH firsts AS (
    SELECT dim_user_key, signup_date, sessionid
    FROM user_signups
    WHERE signup_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dim_user_key ORDER BY signup_date, sessionid NULLS LAST) = 1
),
users AS (
    SELECT * FROM firsts WHERE signup_date >= DATE '2019-01-01' AND signup_date < DATE '2022-06-15'
),
visitors AS (
    SELECT DISTINCT dim_user_key, signup_date, fullvisitorid
    FROM users JOIN web_sessions USING (sessionid)
    WHERE fullvisitorid IS NOT NULL
),
touches AS (
    SELECT DISTINCT dim_user_key, w.sessionid, date_aest, channel
    FROM visitors v
    JOIN web_sessions w ON w.fullvisitorid = v.fullvisitorid
        AND date_aest BETWEEN signup_date - INTERVAL 30 DAY AND signup_date
    LEFT JOIN session_channel c ON c.sessionid = w.sessionid
),
marked AS (
    SELECT dim_user_key, channel, count(*) OVER everything AS n,
        date_aest = min(date_aest) OVER everything AS is_first, date_aest = max(date_aest) OVER everything AS is_last
    FROM touches
    WINDOW everything AS (PARTITION BY dim_user_key)
),
credit AS (
    SELECT dim_user_key, channel, 1 / n AS all_touches,
        is_first::INTEGER / count(*) FILTER (is_first) OVER everything AS first_touch,
        is_last::INTEGER / count(*) FILTER (is_last) OVER everything AS last_touch
    FROM marked
    WINDOW everything AS (PARTITION BY dim_user_key)
)
SELECT date_trunc('month', signup_date)::DATE AS signup_month, channel, sum(coalesce(first_touch, 1)) AS first_touch,
    sum(coalesce(last_touch, 1)) AS last_touch, sum(coalesce(all_touches, 1)) AS all_touches
FROM users LEFT JOIN credit USING (dim_user_key)
GROUP BY ALL
