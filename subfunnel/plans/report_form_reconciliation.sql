-- uses: funnel_report_merged, funnel_report_stacked
WITH merged_days AS (
    SELECT CASE WHEN period = 'Current Year' THEN 'current' ELSE 'prior' END AS period, calendar_date,
           CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(sessions, 0) ELSE coalesce(sessions_ly, 0) END) AS BIGINT) AS sessions,
           CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(visitors, 0) ELSE coalesce(visitors_ly, 0) END) AS BIGINT) AS visitors,
           CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(signups, 0) ELSE coalesce(signups_ly, 0) END) AS BIGINT) AS signups,
           CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(first_subs, 0) ELSE coalesce(first_subs_ly, 0) END) AS BIGINT) AS first_subs,
           CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(return_subs, 0) ELSE coalesce(return_subs_ly, 0) END) AS BIGINT) AS return_subs,
           CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(total_subs, 0) ELSE coalesce(total_subs_ly, 0) END) AS BIGINT) AS total_subs,
           CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(first_subs_annual, 0) ELSE coalesce(first_subs_annual_ly, 0) END) AS BIGINT) AS first_subs_annual,
           CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(return_subs_annual, 0) ELSE coalesce(return_subs_annual_ly, 0) END) AS BIGINT) AS return_subs_annual,
           CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(total_subs_annual, 0) ELSE coalesce(total_subs_annual_ly, 0) END) AS BIGINT) AS total_subs_annual,
           CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(first_subs_payment, 0) ELSE coalesce(first_subs_payment_ly, 0) END) AS BIGINT) AS first_subs_payment,
           CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(return_subs_payment, 0) ELSE coalesce(return_subs_payment_ly, 0) END) AS BIGINT) AS return_subs_payment,
           CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(total_subs_payment, 0) ELSE coalesce(total_subs_payment_ly, 0) END) AS BIGINT) AS total_subs_payment,
           CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(first_subs_annual_payment, 0) ELSE coalesce(first_subs_annual_payment_ly, 0) END) AS BIGINT) AS first_subs_annual_payment,
           CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(return_subs_annual_payment, 0) ELSE coalesce(return_subs_annual_payment_ly, 0) END) AS BIGINT) AS return_subs_annual_payment,
           CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(total_subs_annual_payment, 0) ELSE coalesce(total_subs_annual_payment_ly, 0) END) AS BIGINT) AS total_subs_annual_payment,
           CAST(sum(CASE WHEN period = 'Current Year' THEN coalesce(terminations, 0) ELSE coalesce(terminations_ly, 0) END) AS BIGINT) AS terminations
    FROM funnel_report_merged
    WHERE period IN ('Current Year', 'Last Year')
      AND calendar_date >= DATE '2020-01-01' AND calendar_date < DATE '2022-06-15'
    GROUP BY ALL
),
stacked_days AS (
    SELECT CASE WHEN period = 'C' THEN 'current' ELSE 'prior' END AS period, calendar_date,
           CAST(sum(CASE WHEN period = 'C' THEN coalesce(sessions, 0) ELSE coalesce(sessions_ly, 0) END) AS BIGINT) AS sessions,
           CAST(sum(CASE WHEN period = 'C' THEN coalesce(visitors, 0) ELSE coalesce(visitors_ly, 0) END) AS BIGINT) AS visitors,
           CAST(sum(CASE WHEN period = 'C' THEN coalesce(signups, 0) ELSE coalesce(signups_ly, 0) END) AS BIGINT) AS signups,
           CAST(sum(CASE WHEN period = 'C' THEN coalesce(first_subs, 0) ELSE coalesce(first_subs_ly, 0) END) AS BIGINT) AS first_subs,
           CAST(sum(CASE WHEN period = 'C' THEN coalesce(return_subs, 0) ELSE coalesce(return_subs_ly, 0) END) AS BIGINT) AS return_subs,
           CAST(sum(CASE WHEN period = 'C' THEN coalesce(total_subs, 0) ELSE coalesce(total_subs_ly, 0) END) AS BIGINT) AS total_subs,
           CAST(sum(CASE WHEN period = 'C' THEN coalesce(first_subs_annual, 0) ELSE coalesce(first_subs_annual_ly, 0) END) AS BIGINT) AS first_subs_annual,
           CAST(sum(CASE WHEN period = 'C' THEN coalesce(return_subs_annual, 0) ELSE coalesce(return_subs_annual_ly, 0) END) AS BIGINT) AS return_subs_annual,
           CAST(sum(CASE WHEN period = 'C' THEN coalesce(total_subs_annual, 0) ELSE coalesce(total_subs_annual_ly, 0) END) AS BIGINT) AS total_subs_annual,
           CAST(sum(CASE WHEN period = 'C' THEN coalesce(first_subs_payment, 0) ELSE coalesce(first_subs_payment_ly, 0) END) AS BIGINT) AS first_subs_payment,
           CAST(sum(CASE WHEN period = 'C' THEN coalesce(return_subs_payment, 0) ELSE coalesce(return_subs_payment_ly, 0) END) AS BIGINT) AS return_subs_payment,
           CAST(sum(CASE WHEN period = 'C' THEN coalesce(total_subs_payment, 0) ELSE coalesce(total_subs_payment_ly, 0) END) AS BIGINT) AS total_subs_payment,
           CAST(sum(CASE WHEN period = 'C' THEN coalesce(first_subs_annual_payment, 0) ELSE coalesce(first_subs_annual_payment_ly, 0) END) AS BIGINT) AS first_subs_annual_payment,
           CAST(sum(CASE WHEN period = 'C' THEN coalesce(return_subs_annual_payment, 0) ELSE coalesce(return_subs_annual_payment_ly, 0) END) AS BIGINT) AS return_subs_annual_payment,
           CAST(sum(CASE WHEN period = 'C' THEN coalesce(total_subs_annual_payment, 0) ELSE coalesce(total_subs_annual_payment_ly, 0) END) AS BIGINT) AS total_subs_annual_payment,
           CAST(sum(CASE WHEN period = 'C' THEN coalesce(terminations, 0) ELSE coalesce(terminations_ly, 0) END) AS BIGINT) AS terminations
    FROM funnel_report_stacked
    WHERE period IN ('C', 'L')
      AND calendar_date >= DATE '2020-01-01' AND calendar_date < DATE '2022-06-15'
    GROUP BY ALL
),
m AS (UNPIVOT merged_days ON sessions, visitors, signups, first_subs, return_subs, total_subs, first_subs_annual, return_subs_annual, total_subs_annual, first_subs_payment, return_subs_payment, total_subs_payment, first_subs_annual_payment, return_subs_annual_payment, total_subs_annual_payment, terminations INTO NAME measure VALUE merged),
s AS (UNPIVOT stacked_days ON sessions, visitors, signups, first_subs, return_subs, total_subs, first_subs_annual, return_subs_annual, total_subs_annual, first_subs_payment, return_subs_payment, total_subs_payment, first_subs_annual_payment, return_subs_annual_payment, total_subs_annual_payment, terminations INTO NAME measure VALUE stacked),
joined AS (
    SELECT coalesce(m.period, s.period) AS period,
           coalesce(m.calendar_date, s.calendar_date) AS calendar_date,
           coalesce(m.measure, s.measure) AS measure,
           coalesce(m.merged, 0) AS merged,
           coalesce(s.stacked, 0) AS stacked
    FROM m FULL OUTER JOIN s
      ON m.period = s.period AND m.calendar_date = s.calendar_date AND m.measure = s.measure
)
SELECT period, calendar_date, measure, merged, stacked, stacked - merged AS difference
FROM joined
WHERE stacked <> merged
