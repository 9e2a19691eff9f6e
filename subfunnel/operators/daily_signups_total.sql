SELECT CAST(u.signup_date AS DATE) AS calendar_date, CAST(count(*) AS BIGINT) AS signups
FROM user_signups u
LEFT JOIN web_sessions s ON u.sessionid = s.sessionid
LEFT JOIN session_channel c ON u.sessionid = c.sessionid
WHERE CAST(u.signup_date AS DATE) >= DATE '2020-01-01' AND CAST(u.signup_date AS DATE) < DATE '2022-06-15'
GROUP BY ALL
