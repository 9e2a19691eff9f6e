SELECT dim_subscription_key, recurly_subscription_id, subscription_start_date,
       CAST(row_number() OVER (PARTITION BY recurly_subscription_id
                               ORDER BY subscription_start_date DESC NULLS FIRST,
                                        dim_subscription_key DESC) AS BIGINT) AS record_index,
       CAST(count(*) OVER (PARTITION BY recurly_subscription_id) AS BIGINT) AS contract_records
FROM subscription_dim
WHERE recurly_subscription_id IS NOT NULL
