SELECT CAST(s.date_aest AS DATE) AS session_date, s.sessionid, s.fullvisitorid, s.geonetwork_country,
       c.channel, c.sub_channel, c.channel_detail
FROM web_sessions s
LEFT JOIN session_channel c ON s.sessionid = c.sessionid
WHERE s.date < 20220615
