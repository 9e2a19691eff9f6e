-- uses: funnel_report_merged
SELECT channel,
       CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(sessions,
        0) ELSE 0 END) AS BIGINT) AS sessions,
       CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(signups,
        0) ELSE 0 END) AS BIGINT) AS signups,
       CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(total_subs,
        0) ELSE 0 END) AS BIGINT) AS total_subs,
       CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(total_subs_payment,
        0) ELSE 0 END) AS BIGINT) AS total_subs_payment,
       CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(terminations,
        0) ELSE 0 END) AS BIGINT) AS terminations,
       CAST(sum(CASE WHEN period = 'Last Year' THEN coalesce(sessions_ly,
        0) ELSE 0 END) AS BIGINT) AS sessions_ly,
       CAST(sum(CASE WHEN period = 'Last Year' THEN coalesce(signups_ly,
        0) ELSE 0 END) AS BIGINT) AS signups_ly,
       CAST(sum(CASE WHEN period = 'Last Year' THEN coalesce(total_subs_ly,
        0) ELSE 0 END) AS BIGINT) AS total_subs_ly,
       CAST(sum(CASE WHEN period = 'Last Year' THEN coalesce(total_subs_payment_ly,
        0) ELSE 0 END) AS BIGINT) AS total_subs_payment_ly,
       CAST(sum(CASE WHEN period = 'Last Year' THEN coalesce(terminations_ly,
        0) ELSE 0 END) AS BIGINT) AS terminations_ly
FROM funnel_report_merged
WHERE calendar_date >= DATE '2022-01-01' AND calendar_date <= DATE '2022-06-14'
GROUP BY channel
