WITH latest AS (
    FROM model_metrics WHERE model_version IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY model_version ORDER BY training_date DESC NULLS LAST, id DESC) = 1
)
SELECT model_version, 'accuracy' AS metric, accuracy::DOUBLE AS metric_value,
    0.95::DOUBLE AS threshold, 'HIGH' AS severity
FROM latest WHERE accuracy < 0.95
UNION ALL
SELECT model_version, 'precision', precision_score, 0.85, 'MEDIUM'
FROM latest WHERE precision_score < 0.85
UNION ALL
SELECT model_version, 'response_time', avg(processing_time_ms), 100, 'MEDIUM'
FROM realtime_predictions WHERE model_version IS NOT NULL
GROUP BY model_version HAVING avg(processing_time_ms) > 100
