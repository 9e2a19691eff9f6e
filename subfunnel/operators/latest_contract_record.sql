-- uses: contract_record_sequence
SELECT s.*
FROM subscription_dim s
JOIN contract_record_sequence q
  ON s.dim_subscription_key = q.dim_subscription_key AND q.record_index = 1
