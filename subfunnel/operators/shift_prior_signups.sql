-- uses: daily_signups_total
SELECT CAST(calendar_date + INTERVAL 1 YEAR AS DATE) AS calendar_date, signups AS signups_ly
FROM daily_signups_total
