-- uses: daily_starts
WITH m AS (SELECT CAST(date_trunc('month', calendar_date) AS DATE) AS month, coupon_type_first_invoice,
                  CAST(coalesce(sum(total_subs), 0) AS BIGINT) AS starts
           FROM daily_starts GROUP BY ALL)
SELECT month, coupon_type_first_invoice, starts,
       CASE WHEN sum(starts) OVER (PARTITION BY month) <> 0
            THEN CAST(starts AS DOUBLE) / sum(starts) OVER (PARTITION BY month) END AS share
FROM m
