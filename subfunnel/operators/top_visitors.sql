WITH c AS (SELECT fullvisitorid, count(*) AS sessions FROM web_sessions
           WHERE fullvisitorid IS NOT NULL GROUP BY fullvisitorid)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, fullvisitorid ASC) AS BIGINT) AS rank,
       fullvisitorid, CAST(sessions AS BIGINT) AS sessions,
       CAST(sessions AS DOUBLE) / (SELECT count(*) FROM web_sessions) AS share
FROM c
ORDER BY sessions DESC, fullvisitorid ASC
LIMIT 100
