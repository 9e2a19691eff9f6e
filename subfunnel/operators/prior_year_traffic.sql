-- uses: attributed_sessions
SELECT CAST(session_date + INTERVAL 1 YEAR AS DATE) AS calendar_date,
       channel, sub_channel, channel_detail, geonetwork_country,
       CAST(count(sessionid) AS BIGINT) AS sessions_ly,
       CAST(count(DISTINCT fullvisitorid) AS BIGINT) AS visitors_ly
FROM attributed_sessions
WHERE session_date >= DATE '2020-01-01' AND session_date <= DATE '2021-12-17'
GROUP BY ALL
