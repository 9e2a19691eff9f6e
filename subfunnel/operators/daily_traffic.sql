-- uses: attributed_sessions
SELECT session_date AS calendar_date, channel, sub_channel, channel_detail, geonetwork_country,
       CAST(count(sessionid) AS BIGINT) AS sessions,
       CAST(count(DISTINCT fullvisitorid) AS BIGINT) AS visitors
FROM attributed_sessions
WHERE session_date >= DATE '2019-01-01'
GROUP BY ALL
