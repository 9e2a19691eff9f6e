-- uses: daily_traffic_distinct
SELECT CAST(calendar_date + INTERVAL 1 YEAR AS DATE) AS calendar_date,
       channel, sub_channel, channel_detail, geonetwork_country,
       sessions AS sessions_ly, visitors AS visitors_ly
FROM daily_traffic_distinct
