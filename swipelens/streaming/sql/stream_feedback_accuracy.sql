SELECT coalesce(model_version, 'unknown') AS model_version,
    count(*) FILTER (is_fraud AND actual_fraud) AS tp,
    count(*) FILTER (is_fraud AND NOT actual_fraud) AS fp,
    count(*) FILTER (NOT is_fraud AND NOT actual_fraud) AS tn,
    count(*) FILTER (NOT is_fraud AND actual_fraud) AS fn,
    count(*) AS sample_size, (tp + tn) / sample_size AS accuracy,
    sample_size >= 50 AND accuracy < 0.85 AS degraded
FROM (${judged_predictions}) WHERE actual_fraud IS NOT NULL GROUP BY 1
