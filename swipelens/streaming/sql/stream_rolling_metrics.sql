WITH members AS (
    SELECT *, date_trunc('hour', prediction_timestamp) + to_hours(unnest(range(25))) AS window_end
    FROM realtime_predictions
)
SELECT window_end, count(*) AS total_predictions, count(*) FILTER (is_fraud) AS total_frauds,
    count(*) FILTER (prediction_timestamp > window_end - INTERVAL 1 HOUR) AS predictions_last_hour,
    count(*) FILTER (is_fraud AND prediction_timestamp > window_end - INTERVAL 1 HOUR)
        AS frauds_last_hour,
    avg(amount) AS avg_transaction_amount, avg(fraud_probability) AS avg_fraud_probability,
    coalesce(avg(processing_time_ms), 0) AS avg_processing_time,
    count(*) FILTER (risk_level = 'HIGH') AS high_risk_count,
    count(*) FILTER (risk_level = 'MEDIUM') AS medium_risk_count,
    count(*) FILTER (risk_level = 'LOW') AS low_risk_count
FROM members
WHERE prediction_timestamp > window_end - INTERVAL 24 HOUR AND prediction_timestamp <= window_end
GROUP BY window_end
