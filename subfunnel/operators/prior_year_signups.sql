-- uses: attributed_sessions
SELECT CAST(CAST(u.signup_date AS DATE) + INTERVAL 1 YEAR AS DATE) AS calendar_date,
       c.channel, c.sub_channel, c.channel_detail, a.geonetwork_country,
       CAST(count(*) AS BIGINT) AS signups_ly
FROM user_signups u
LEFT JOIN attributed_sessions a ON u.sessionid = a.sessionid
LEFT JOIN session_channel c ON u.sessionid = c.sessionid
WHERE CAST(u.signup_date AS DATE) >= DATE '2020-01-01' AND CAST(u.signup_date AS DATE) <= DATE '2021-12-17'
GROUP BY ALL
