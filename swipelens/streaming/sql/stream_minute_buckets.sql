SELECT date_trunc('minute', prediction_timestamp) AS bucket_start, count(*) AS transaction_count,
    count(*) FILTER (is_fraud) AS fraud_count, avg(fraud_probability) AS avg_fraud_prob,
    avg(amount) AS avg_amount
FROM realtime_predictions WHERE prediction_timestamp IS NOT NULL GROUP BY 1
