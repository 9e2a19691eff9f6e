-- uses: daily_terminations_stacked
SELECT CAST(calendar_date + INTERVAL 1 YEAR AS DATE) AS calendar_date, platform_group, channel, sub_channel, channel_detail, geonetwork_country, initial_plan,
       coupon_type_first_invoice, has_paying_subscription,
       terminations AS terminations_ly
FROM daily_terminations_stacked
