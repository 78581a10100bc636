SELECT grain, date_trunc(grain, prediction_timestamp) AS bucket_start,
    count(*) AS transaction_count, count(*) FILTER (is_fraud) AS fraud_count,
    avg(fraud_probability) AS avg_fraud_prob, avg(amount) AS avg_amount
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM (${aged_predictions}))
WHERE age < INTERVAL 24 HOUR GROUP BY ALL
