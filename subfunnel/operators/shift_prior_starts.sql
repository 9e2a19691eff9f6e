-- uses: daily_starts_distinct
SELECT CAST(calendar_date + INTERVAL 1 YEAR AS DATE) AS calendar_date, channel, sub_channel, channel_detail, geonetwork_country, initial_plan,
       coupon_type_first_invoice, has_paying_subscription,
       first_subs AS first_subs_ly, return_subs AS return_subs_ly, total_subs AS total_subs_ly,
       first_subs_annual AS first_subs_annual_ly, return_subs_annual AS return_subs_annual_ly,
       total_subs_annual AS total_subs_annual_ly
FROM daily_starts_distinct
