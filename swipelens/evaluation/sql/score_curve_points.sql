SELECT DISTINCT model_version, p AS threshold,
    (sum(is_fraud) OVER above)::BIGINT AS tp, (sum(1 - is_fraud) OVER above)::BIGINT AS fp,
    coalesce(tp / nullif(sum(is_fraud) OVER model, 0), 0) AS recall_score,
    coalesce(fp / nullif(sum(1 - is_fraud) OVER model, 0), 0) AS false_positive_rate,
    tp / (tp + fp) AS precision_score, avg(is_fraud) OVER model AS baseline
FROM (${usable_scores})
WINDOW model AS (PARTITION BY model_version), above AS (PARTITION BY model_version ORDER BY p DESC)
