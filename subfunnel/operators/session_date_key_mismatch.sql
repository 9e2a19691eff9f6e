WITH d AS (
    SELECT CAST(date_aest AS DATE) AS session_date,
           CASE WHEN "date" BETWEEN 10000101 AND 99991231 THEN try_strptime(CAST("date" AS VARCHAR), '%Y%m%d')::DATE END AS key_date
    FROM web_sessions
)
SELECT session_date, key_date, CAST(count(*) AS BIGINT) AS sessions
FROM d
WHERE session_date IS DISTINCT FROM key_date OR session_date IS NULL
GROUP BY ALL
