WITH flags AS (
    SELECT CAST(date_trunc('month', u.signup_date) AS DATE) AS signup_month, u.sessionid,
           EXISTS (SELECT 1 FROM web_sessions s WHERE s.sessionid = u.sessionid) AS known,
           EXISTS (SELECT 1 FROM session_channel c WHERE c.sessionid = u.sessionid) AS attributed
    FROM user_signups u
)
SELECT signup_month,
       CAST(count(*) AS BIGINT) AS signups,
       CAST(count(*) FILTER (WHERE sessionid IS NULL) AS BIGINT) AS no_session,
       CAST(count(*) FILTER (WHERE sessionid IS NOT NULL AND NOT known) AS BIGINT) AS unknown_session,
       CAST(count(*) FILTER (WHERE known AND NOT attributed) AS BIGINT) AS unattributed
FROM flags
GROUP BY signup_month
