SELECT count(*) AS total_predictions, count(*) FILTER (is_fraud) AS total_frauds,
    coalesce(round(avg(if(is_fraud, 10000, 0))) / 10000, 0)::DECIMAL(5, 4) AS fraud_rate,
    coalesce(round(avg((fraud_probability * 10000)::BIGINT)) / 10000, 0)::DECIMAL(5, 4)
        AS avg_fraud_probability,
    coalesce(round(avg((amount * 100)::BIGINT)) / 100, 0)::DECIMAL(10, 2) AS avg_transaction_amount,
    coalesce(round(avg(processing_time_ms::BIGINT * 100)) / 100, 0)::DECIMAL(12, 2)
        AS avg_processing_time,
    count(*) FILTER (age < INTERVAL 1 HOUR) AS predictions_last_hour,
    count(*) FILTER (age < INTERVAL 1 HOUR AND is_fraud) AS frauds_last_hour,
    count(*) FILTER (risk_level = 'HIGH') AS high_risk_count,
    count(*) FILTER (risk_level = 'MEDIUM') AS medium_risk_count,
    count(*) FILTER (risk_level = 'LOW') AS low_risk_count
FROM (${aged_predictions})
