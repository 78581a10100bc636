SELECT counter_name, count(*) AS counter_value
FROM (
    SELECT unnest(['prediction_count', 'risk_level:' || risk_level,
        if(is_fraud, 'fraud_detected_count', NULL)]) AS counter_name
    FROM realtime_predictions
)
WHERE counter_name IS NOT NULL GROUP BY counter_name
