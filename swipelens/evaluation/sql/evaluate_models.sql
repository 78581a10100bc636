WITH ranked AS (
    SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mean_rank,
        avg(is_fraud) OVER (PARTITION BY model_version ORDER BY p DESC) AS precision_here
    FROM (${usable_scores}) WINDOW up AS (PARTITION BY model_version ORDER BY p)
)
SELECT model_version, count(*) AS sample_size,
    count(*) FILTER (p > 0.5 AND is_fraud = 1) AS tp,
    count(*) FILTER (p > 0.5 AND is_fraud = 0) AS fp,
    count(*) FILTER (p <= 0.5 AND is_fraud = 0) AS tn,
    count(*) FILTER (p <= 0.5 AND is_fraud = 1) AS fn,
    (tp + tn) / sample_size AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
    coalesce(tn / nullif(tn + fp, 0), 0) AS specificity,
    coalesce(fp / nullif(tn + fp, 0), 0) AS false_positive_rate,
    coalesce(fn / nullif(tp + fn, 0), 0) AS false_negative_rate,
    coalesce(tn / nullif(tn + fn, 0), 0) AS negative_predictive_value,
    coalesce((sum(mean_rank * is_fraud) - (tp + fn) * (tp + fn + 1) / 2)
        / nullif((tp + fn) * (tn + fp), 0), 0) AS auc_score,
    coalesce(avg(precision_here) FILTER (is_fraud = 1), 0) AS average_precision,
    1000000 * recall_score - 100000 * false_positive_rate AS net_benefit
FROM ranked GROUP BY model_version
