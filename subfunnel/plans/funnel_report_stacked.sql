-- uses: daily_payments_distinct, daily_starts_distinct, daily_traffic_distinct, daily_signups_total, daily_terminations_stacked, shift_prior_payments, shift_prior_starts, shift_prior_traffic, shift_prior_signups, shift_prior_terminations
SELECT period, calendar_date, channel, sub_channel, channel_detail, geonetwork_country, initial_plan, coupon_type_first_invoice, has_paying_subscription,
       CAST(coalesce(sessions, 0) AS BIGINT) AS sessions,
       CAST(coalesce(visitors, 0) AS BIGINT) AS visitors,
       CAST(coalesce(signups, 0) AS BIGINT) AS signups,
       CAST(coalesce(terminations, 0) AS BIGINT) AS terminations,
       CAST(coalesce(sessions_ly, 0) AS BIGINT) AS sessions_ly,
       CAST(coalesce(visitors_ly, 0) AS BIGINT) AS visitors_ly,
       CAST(coalesce(signups_ly, 0) AS BIGINT) AS signups_ly,
       CAST(coalesce(terminations_ly, 0) AS BIGINT) AS terminations_ly,
       CAST(coalesce(first_subs, 0) AS BIGINT) AS first_subs,
       CAST(coalesce(return_subs, 0) AS BIGINT) AS return_subs,
       CAST(coalesce(total_subs, 0) AS BIGINT) AS total_subs,
       CAST(coalesce(first_subs_annual, 0) AS BIGINT) AS first_subs_annual,
       CAST(coalesce(return_subs_annual, 0) AS BIGINT) AS return_subs_annual,
       CAST(coalesce(total_subs_annual, 0) AS BIGINT) AS total_subs_annual,
       CAST(coalesce(first_subs_ly, 0) AS BIGINT) AS first_subs_ly,
       CAST(coalesce(return_subs_ly, 0) AS BIGINT) AS return_subs_ly,
       CAST(coalesce(total_subs_ly, 0) AS BIGINT) AS total_subs_ly,
       CAST(coalesce(first_subs_annual_ly, 0) AS BIGINT) AS first_subs_annual_ly,
       CAST(coalesce(return_subs_annual_ly, 0) AS BIGINT) AS return_subs_annual_ly,
       CAST(coalesce(total_subs_annual_ly, 0) AS BIGINT) AS total_subs_annual_ly,
       CAST(coalesce(first_subs_payment, 0) AS BIGINT) AS first_subs_payment,
       CAST(coalesce(return_subs_payment, 0) AS BIGINT) AS return_subs_payment,
       CAST(coalesce(total_subs_payment, 0) AS BIGINT) AS total_subs_payment,
       CAST(coalesce(first_subs_annual_payment, 0) AS BIGINT) AS first_subs_annual_payment,
       CAST(coalesce(return_subs_annual_payment, 0) AS BIGINT) AS return_subs_annual_payment,
       CAST(coalesce(total_subs_annual_payment, 0) AS BIGINT) AS total_subs_annual_payment,
       CAST(coalesce(first_subs_payment_ly, 0) AS BIGINT) AS first_subs_payment_ly,
       CAST(coalesce(return_subs_payment_ly, 0) AS BIGINT) AS return_subs_payment_ly,
       CAST(coalesce(total_subs_payment_ly, 0) AS BIGINT) AS total_subs_payment_ly,
       CAST(coalesce(first_subs_annual_payment_ly, 0) AS BIGINT) AS first_subs_annual_payment_ly,
       CAST(coalesce(return_subs_annual_payment_ly, 0) AS BIGINT) AS return_subs_annual_payment_ly,
       CAST(coalesce(total_subs_annual_payment_ly, 0) AS BIGINT) AS total_subs_annual_payment_ly
FROM (
    SELECT 'C' AS period, * FROM daily_payments_distinct
    UNION ALL BY NAME
    SELECT 'C' AS period, * FROM daily_starts_distinct
    UNION ALL BY NAME
    SELECT 'C' AS period, * FROM daily_traffic_distinct
    UNION ALL BY NAME
    SELECT 'C' AS period, * FROM daily_signups_total
    UNION ALL BY NAME
    SELECT 'C' AS period, * EXCLUDE (platform_group) FROM daily_terminations_stacked
    UNION ALL BY NAME
    SELECT 'L' AS period, * FROM shift_prior_payments
    UNION ALL BY NAME
    SELECT 'L' AS period, * FROM shift_prior_starts
    UNION ALL BY NAME
    SELECT 'L' AS period, * FROM shift_prior_traffic
    UNION ALL BY NAME
    SELECT 'L' AS period, * FROM shift_prior_signups
    UNION ALL BY NAME
    SELECT 'L' AS period, * EXCLUDE (platform_group) FROM shift_prior_terminations
)
