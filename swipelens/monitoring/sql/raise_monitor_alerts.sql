WITH measures AS (
    SELECT prediction_timestamp::DATE AS check_date,
        unnest(['model_drift', 'performance_degradation', 'high_latency']) AS alert_type,
        unnest([is_fraud::INTEGER, (is_fraud = actual_fraud)::INTEGER, processing_time_ms]) AS x
    FROM (${judged_predictions}) WHERE prediction_timestamp IS NOT NULL
)
SELECT check_date, alert_type, count(x) AS sample_size, avg(x) AS observed,
    coalesce(CASE alert_type
        WHEN 'model_drift' THEN count(x) >= 100 AND 100 * sum(x) > 15 * count(x)
        WHEN 'performance_degradation' THEN count(x) >= 50 AND 100 * sum(x) < 85 * count(x)
        ELSE avg(x) > 1000 END, false) AS raised,
    if(raised, if(alert_type = 'high_latency', 'medium', 'high'), NULL) AS severity
FROM measures GROUP BY check_date, alert_type
