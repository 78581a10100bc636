SELECT count(*) AS total_predictions, count(*) FILTER (is_fraud) AS fraud_detected,
    coalesce(avg(is_fraud::INTEGER), 0) AS detection_rate,
    count(*) FILTER (risk_level = 'LOW') AS low_risk_count,
    count(*) FILTER (risk_level = 'MEDIUM') AS medium_risk_count,
    count(*) FILTER (risk_level = 'HIGH') AS high_risk_count,
    avg(ms) AS avg_ms, quantile_cont(ms, 0.95) AS p95_ms, quantile_cont(ms, 0.99) AS p99_ms,
    if(avg_ms > 1000, 'degraded', 'healthy') AS health
FROM (
    SELECT *, if(row_number() OVER (ORDER BY id DESC) <= 1000,
        coalesce(processing_time_ms, 0), NULL) AS ms
    FROM realtime_predictions
)
