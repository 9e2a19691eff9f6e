-- uses: attributed_sessions
SELECT CAST(u.signup_date AS DATE) AS calendar_date, c.channel, c.sub_channel, c.channel_detail,
       a.geonetwork_country, CAST(count(*) AS BIGINT) AS signups
FROM user_signups u
LEFT JOIN attributed_sessions a ON u.sessionid = a.sessionid
LEFT JOIN session_channel c ON u.sessionid = c.sessionid
WHERE CAST(u.signup_date AS DATE) >= DATE '2019-01-01' AND CAST(u.signup_date AS DATE) < DATE '2022-06-15'
GROUP BY ALL
