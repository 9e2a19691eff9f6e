SELECT max(CAST(subscription_start_date AS DATE)) AS max_date FROM subscription_dim
