-- uses: contract_record_sequence
SELECT s.recurly_subscription_id,
       CAST(count(*) AS BIGINT) AS records,
       CAST(count(s.termination_date) AS BIGINT) AS ended_records,
       min(s.subscription_start_date) AS first_start,
       max(s.subscription_start_date) AS latest_start,
       max(CASE WHEN q.record_index = 1 THEN s.subscription_platform END) AS latest_platform,
       max(CASE WHEN q.record_index = 1 THEN s.initial_plan END) AS latest_plan,
       bool_or(q.record_index = 1 AND s.termination_date IS NOT NULL) AS latest_terminated
FROM subscription_dim s
JOIN contract_record_sequence q ON s.dim_subscription_key = q.dim_subscription_key
GROUP BY s.recurly_subscription_id
