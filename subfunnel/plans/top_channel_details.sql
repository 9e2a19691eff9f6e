-- uses: daily_traffic
WITH s AS (SELECT channel_detail, sum(sessions) AS sessions FROM daily_traffic
           WHERE channel_detail IS NOT NULL GROUP BY channel_detail)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, channel_detail ASC) AS BIGINT) AS rank,
       channel_detail, CAST(sessions AS BIGINT) AS sessions
FROM s
ORDER BY sessions DESC, channel_detail ASC
LIMIT 20
