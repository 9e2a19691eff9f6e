-- uses: daily_traffic, prior_year_traffic, daily_signups, prior_year_signups, daily_starts, prior_year_starts, daily_payments_by_cohort, prior_year_payments, daily_terminations, prior_year_terminations
-- Families are stacked with missing keys NULL; a measure a family does not fill counts
-- as 0 wherever another family has a row on the key.
WITH stack AS (
    SELECT DISTINCT * FROM (
    SELECT 'Current Year' AS period, 'traffic' AS family, * FROM daily_traffic
    UNION ALL BY NAME
    SELECT 'Last Year' AS period, 'traffic_ly' AS family, * FROM prior_year_traffic
    UNION ALL BY NAME
    SELECT 'Current Year' AS period, 'signups' AS family, * FROM daily_signups
    UNION ALL BY NAME
    SELECT 'Last Year' AS period, 'signups_ly' AS family, * FROM prior_year_signups
    UNION ALL BY NAME
    SELECT 'Current Year' AS period, 'starts' AS family, * FROM daily_starts
    UNION ALL BY NAME
    SELECT 'Last Year' AS period, 'starts_ly' AS family, * FROM prior_year_starts
    UNION ALL BY NAME
    SELECT 'Current Year' AS period, 'payments' AS family, * FROM daily_payments_by_cohort
    UNION ALL BY NAME
    SELECT 'Last Year' AS period, 'payments_ly' AS family, * FROM prior_year_payments
    UNION ALL BY NAME
    SELECT 'Current Year' AS period, 'terminations' AS family, * EXCLUDE (platform_group) FROM daily_terminations
    UNION ALL BY NAME
    SELECT 'Last Year' AS period, 'terminations_ly' AS family, * EXCLUDE (platform_group) FROM prior_year_terminations
    )
)
SELECT DATE '2022-06-14' AS last_date, period, calendar_date, channel, sub_channel, channel_detail, geonetwork_country, initial_plan, coupon_type_first_invoice, has_paying_subscription,
       CASE WHEN count(*) FILTER (WHERE family <> 'traffic') > 0 THEN CAST(coalesce(sum(sessions), 0) AS BIGINT) ELSE CAST(sum(sessions) AS BIGINT) END AS sessions,
       CASE WHEN count(*) FILTER (WHERE family <> 'traffic') > 0 THEN CAST(coalesce(sum(visitors), 0) AS BIGINT) ELSE CAST(sum(visitors) AS BIGINT) END AS visitors,
       CASE WHEN count(*) FILTER (WHERE family <> 'signups') > 0 THEN CAST(coalesce(sum(signups), 0) AS BIGINT) ELSE CAST(sum(signups) AS BIGINT) END AS signups,
       CASE WHEN count(*) FILTER (WHERE family <> 'signups_ly') > 0 THEN CAST(coalesce(sum(signups_ly), 0) AS BIGINT) ELSE CAST(sum(signups_ly) AS BIGINT) END AS signups_ly,
       CASE WHEN count(*) FILTER (WHERE family <> 'starts') > 0 THEN CAST(coalesce(sum(first_subs), 0) AS BIGINT) ELSE CAST(sum(first_subs) AS BIGINT) END AS first_subs,
       CASE WHEN count(*) FILTER (WHERE family <> 'starts') > 0 THEN CAST(coalesce(sum(return_subs), 0) AS BIGINT) ELSE CAST(sum(return_subs) AS BIGINT) END AS return_subs,
       CASE WHEN count(*) FILTER (WHERE family <> 'starts') > 0 THEN CAST(coalesce(sum(total_subs), 0) AS BIGINT) ELSE CAST(sum(total_subs) AS BIGINT) END AS total_subs,
       CASE WHEN count(*) FILTER (WHERE family <> 'starts') > 0 THEN CAST(coalesce(sum(first_subs_annual), 0) AS BIGINT) ELSE CAST(sum(first_subs_annual) AS BIGINT) END AS first_subs_annual,
       CASE WHEN count(*) FILTER (WHERE family <> 'starts') > 0 THEN CAST(coalesce(sum(return_subs_annual), 0) AS BIGINT) ELSE CAST(sum(return_subs_annual) AS BIGINT) END AS return_subs_annual,
       CASE WHEN count(*) FILTER (WHERE family <> 'starts') > 0 THEN CAST(coalesce(sum(total_subs_annual), 0) AS BIGINT) ELSE CAST(sum(total_subs_annual) AS BIGINT) END AS total_subs_annual,
       CASE WHEN count(*) FILTER (WHERE family <> 'starts_ly') > 0 THEN CAST(coalesce(sum(first_subs_ly), 0) AS BIGINT) ELSE CAST(sum(first_subs_ly) AS BIGINT) END AS first_subs_ly,
       CASE WHEN count(*) FILTER (WHERE family <> 'starts_ly') > 0 THEN CAST(coalesce(sum(return_subs_ly), 0) AS BIGINT) ELSE CAST(sum(return_subs_ly) AS BIGINT) END AS return_subs_ly,
       CASE WHEN count(*) FILTER (WHERE family <> 'starts_ly') > 0 THEN CAST(coalesce(sum(total_subs_ly), 0) AS BIGINT) ELSE CAST(sum(total_subs_ly) AS BIGINT) END AS total_subs_ly,
       CASE WHEN count(*) FILTER (WHERE family <> 'starts_ly') > 0 THEN CAST(coalesce(sum(first_subs_annual_ly), 0) AS BIGINT) ELSE CAST(sum(first_subs_annual_ly) AS BIGINT) END AS first_subs_annual_ly,
       CASE WHEN count(*) FILTER (WHERE family <> 'starts_ly') > 0 THEN CAST(coalesce(sum(return_subs_annual_ly), 0) AS BIGINT) ELSE CAST(sum(return_subs_annual_ly) AS BIGINT) END AS return_subs_annual_ly,
       CASE WHEN count(*) FILTER (WHERE family <> 'starts_ly') > 0 THEN CAST(coalesce(sum(total_subs_annual_ly), 0) AS BIGINT) ELSE CAST(sum(total_subs_annual_ly) AS BIGINT) END AS total_subs_annual_ly,
       CASE WHEN count(*) FILTER (WHERE family <> 'payments') > 0 THEN CAST(coalesce(sum(first_subs_payment), 0) AS BIGINT) ELSE CAST(sum(first_subs_payment) AS BIGINT) END AS first_subs_payment,
       CASE WHEN count(*) FILTER (WHERE family <> 'payments') > 0 THEN CAST(coalesce(sum(return_subs_payment), 0) AS BIGINT) ELSE CAST(sum(return_subs_payment) AS BIGINT) END AS return_subs_payment,
       CASE WHEN count(*) FILTER (WHERE family <> 'payments') > 0 THEN CAST(coalesce(sum(total_subs_payment), 0) AS BIGINT) ELSE CAST(sum(total_subs_payment) AS BIGINT) END AS total_subs_payment,
       CASE WHEN count(*) FILTER (WHERE family <> 'payments') > 0 THEN CAST(coalesce(sum(first_subs_annual_payment), 0) AS BIGINT) ELSE CAST(sum(first_subs_annual_payment) AS BIGINT) END AS first_subs_annual_payment,
       CASE WHEN count(*) FILTER (WHERE family <> 'payments') > 0 THEN CAST(coalesce(sum(return_subs_annual_payment), 0) AS BIGINT) ELSE CAST(sum(return_subs_annual_payment) AS BIGINT) END AS return_subs_annual_payment,
       CASE WHEN count(*) FILTER (WHERE family <> 'payments') > 0 THEN CAST(coalesce(sum(total_subs_annual_payment), 0) AS BIGINT) ELSE CAST(sum(total_subs_annual_payment) AS BIGINT) END AS total_subs_annual_payment,
       CASE WHEN count(*) FILTER (WHERE family <> 'payments_ly') > 0 THEN CAST(coalesce(sum(first_subs_payment_ly), 0) AS BIGINT) ELSE CAST(sum(first_subs_payment_ly) AS BIGINT) END AS first_subs_payment_ly,
       CASE WHEN count(*) FILTER (WHERE family <> 'payments_ly') > 0 THEN CAST(coalesce(sum(return_subs_payment_ly), 0) AS BIGINT) ELSE CAST(sum(return_subs_payment_ly) AS BIGINT) END AS return_subs_payment_ly,
       CASE WHEN count(*) FILTER (WHERE family <> 'payments_ly') > 0 THEN CAST(coalesce(sum(total_subs_payment_ly), 0) AS BIGINT) ELSE CAST(sum(total_subs_payment_ly) AS BIGINT) END AS total_subs_payment_ly,
       CASE WHEN count(*) FILTER (WHERE family <> 'payments_ly') > 0 THEN CAST(coalesce(sum(first_subs_annual_payment_ly), 0) AS BIGINT) ELSE CAST(sum(first_subs_annual_payment_ly) AS BIGINT) END AS first_subs_annual_payment_ly,
       CASE WHEN count(*) FILTER (WHERE family <> 'payments_ly') > 0 THEN CAST(coalesce(sum(return_subs_annual_payment_ly), 0) AS BIGINT) ELSE CAST(sum(return_subs_annual_payment_ly) AS BIGINT) END AS return_subs_annual_payment_ly,
       CASE WHEN count(*) FILTER (WHERE family <> 'payments_ly') > 0 THEN CAST(coalesce(sum(total_subs_annual_payment_ly), 0) AS BIGINT) ELSE CAST(sum(total_subs_annual_payment_ly) AS BIGINT) END AS total_subs_annual_payment_ly,
       CASE WHEN count(*) FILTER (WHERE family <> 'terminations') > 0 THEN CAST(coalesce(sum(terminations), 0) AS BIGINT) ELSE CAST(sum(terminations) AS BIGINT) END AS terminations,
       CASE WHEN count(*) FILTER (WHERE family <> 'terminations_ly') > 0 THEN CAST(coalesce(sum(terminations_ly), 0) AS BIGINT) ELSE CAST(sum(terminations_ly) AS BIGINT) END AS terminations_ly,
       CASE WHEN count(*) FILTER (WHERE family <> 'traffic_ly') > 0 THEN CAST(coalesce(sum(sessions_ly), 0) AS BIGINT) ELSE CAST(sum(sessions_ly) AS BIGINT) END AS sessions_ly,
       CASE WHEN count(*) FILTER (WHERE family <> 'traffic_ly') > 0 THEN CAST(coalesce(sum(visitors_ly), 0) AS BIGINT) ELSE CAST(sum(visitors_ly) AS BIGINT) END AS visitors_ly
FROM stack
GROUP BY period, calendar_date, channel, sub_channel, channel_detail, geonetwork_country, initial_plan, coupon_type_first_invoice, has_paying_subscription
