WITH grouped AS (
    SELECT is_fraud, unnest(['gender', 'state', 'job', 'age_group']) AS dimension,
        unnest([gender, state, job, CASE WHEN age > 100 THEN NULL WHEN age > 65 THEN '65+'
            WHEN age > 50 THEN '51-65' WHEN age > 35 THEN '36-50' WHEN age > 25 THEN '26-35'
            WHEN age > 0 THEN '18-25' END]) AS group_value
    FROM (${labelled_transactions})
)
SELECT dimension, group_value, count(*) AS transaction_count,
    sum(is_fraud)::BIGINT AS fraud_count, fraud_count / transaction_count AS fraud_rate
FROM grouped WHERE group_value IS NOT NULL
GROUP BY dimension, group_value
HAVING dimension <> 'state' OR count(*) >= 10
QUALIFY dimension <> 'job'
    OR row_number() OVER (PARTITION BY dimension ORDER BY fraud_rate DESC, group_value) <= 10
