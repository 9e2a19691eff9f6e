WITH numbered AS (
    SELECT recurly_subscription_id AS contract, subscription_start_date AS start_at,
           initial_plan, plan_change,
           row_number() OVER (PARTITION BY recurly_subscription_id
                              ORDER BY subscription_start_date DESC NULLS FIRST,
                                       dim_subscription_key DESC,
                                       initial_plan ASC NULLS FIRST,
                                       plan_change ASC NULLS FIRST) AS pos
    FROM subscription_dim
    WHERE recurly_subscription_id IS NOT NULL
)
SELECT CAST(date_trunc('month', CAST(later.start_at AS DATE)) AS DATE) AS month,
       earlier.initial_plan AS from_plan, later.initial_plan AS to_plan,
       CAST(count(*) AS BIGINT) AS changes,
       CAST(count(CASE WHEN later.plan_change THEN 1 END) AS BIGINT) AS flagged_plan_change
FROM numbered AS later
JOIN numbered AS earlier
  ON earlier.contract = later.contract AND earlier.pos = later.pos + 1
WHERE later.initial_plan IS DISTINCT FROM earlier.initial_plan
GROUP BY ALL
