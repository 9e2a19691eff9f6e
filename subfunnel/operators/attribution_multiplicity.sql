WITH s AS (SELECT sessionid, count(*) AS n FROM web_sessions GROUP BY sessionid),
     c AS (SELECT sessionid, count(*) AS n,
                  count(DISTINCT (coalesce(channel, '<null>') || '|' || coalesce(sub_channel, '<null>') || '|' ||
                                  coalesce(channel_detail, '<null>'))) AS d
           FROM (SELECT sessionid, channel, sub_channel, channel_detail FROM session_channel)
           GROUP BY sessionid)
SELECT coalesce(s.sessionid, c.sessionid) AS sessionid,
       CAST(coalesce(s.n, 0) AS BIGINT) AS session_rows,
       CAST(coalesce(c.n, 0) AS BIGINT) AS attribution_rows,
       CAST(coalesce(c.d, 0) AS BIGINT) AS distinct_attributions
FROM s FULL OUTER JOIN c ON s.sessionid = c.sessionid
WHERE coalesce(s.n, 0) <> 1 OR coalesce(c.n, 0) <> 1
