-- uses: daily_payments_distinct
SELECT CAST(calendar_date + INTERVAL 1 YEAR AS DATE) AS calendar_date, channel, sub_channel, channel_detail, geonetwork_country, initial_plan,
       coupon_type_first_invoice, has_paying_subscription,
       first_subs_payment AS first_subs_payment_ly, return_subs_payment AS return_subs_payment_ly,
       total_subs_payment AS total_subs_payment_ly,
       first_subs_annual_payment AS first_subs_annual_payment_ly,
       return_subs_annual_payment AS return_subs_annual_payment_ly,
       total_subs_annual_payment AS total_subs_annual_payment_ly
FROM daily_payments_distinct
