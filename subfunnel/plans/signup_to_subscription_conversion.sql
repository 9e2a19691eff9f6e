WITH f AS (SELECT dim_user_key, min(signup_date) AS first_signup FROM user_signups
           WHERE signup_date IS NOT NULL GROUP BY dim_user_key),
     u AS (SELECT f.dim_user_key, f.first_signup,
                  coalesce(bool_or(s.subscription_start_date >= f.first_signup), false) AS converted,
                  coalesce(bool_or(s.subscription_start_date >= f.first_signup
                                   AND s.subscription_start_date <= f.first_signup + INTERVAL 30 DAY), false) AS fast
           FROM f LEFT JOIN subscription_dim s ON f.dim_user_key = s.dim_user_key
           GROUP BY f.dim_user_key, f.first_signup)
SELECT CAST(date_trunc('month', first_signup) AS DATE) AS signup_month,
       CAST(count(*) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE converted) AS BIGINT) AS converted_users,
       CAST(count(*) FILTER (WHERE fast) AS BIGINT) AS converted_30d
FROM u
GROUP BY ALL
