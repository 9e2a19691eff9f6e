-- uses: funnel_report_merged
SELECT period, channel,
       CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(sessions,
        0) ELSE coalesce(sessions_ly,
        0) END) AS BIGINT) AS sessions,
       CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(signups,
        0) ELSE coalesce(signups_ly,
        0) END) AS BIGINT) AS signups,
       CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(total_subs,
        0) ELSE coalesce(total_subs_ly,
        0) END) AS BIGINT) AS total_subs,
       CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(total_subs_payment,
        0) ELSE coalesce(total_subs_payment_ly,
        0) END) AS BIGINT) AS total_subs_payment,
       CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(terminations,
        0) ELSE coalesce(terminations_ly,
        0) END) AS BIGINT) AS terminations
FROM funnel_report_merged
GROUP BY period, channel
