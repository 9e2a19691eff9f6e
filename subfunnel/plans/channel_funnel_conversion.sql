-- uses: funnel_report_merged
WITH sums AS (
    SELECT CAST(date_trunc('month', calendar_date) AS DATE) AS month, channel,
           CAST(sum(coalesce(sessions, 0)) AS BIGINT) AS sessions,
           CAST(sum(coalesce(signups, 0)) AS BIGINT) AS signups,
           CAST(sum(coalesce(total_subs, 0)) AS BIGINT) AS total_subs,
           CAST(sum(coalesce(total_subs_payment, 0)) AS BIGINT) AS total_subs_payment
    FROM funnel_report_merged
    WHERE period = 'Current Year'
    GROUP BY ALL
)
SELECT month, channel, sessions, signups, total_subs, total_subs_payment,
       CASE WHEN sessions > 0 THEN CAST(signups AS DOUBLE) / sessions END AS signup_rate,
       CASE WHEN signups > 0 THEN CAST(total_subs AS DOUBLE) / signups END AS start_rate,
       CASE WHEN total_subs > 0 THEN CAST(total_subs_payment AS DOUBLE) / total_subs END AS payment_rate
FROM sums
