WITH metrics AS (
    SELECT model_version, auc_score,
        unnest(['accuracy', 'precision', 'recall', 'f1_score', 'roc_auc']) AS metric,
        unnest([accuracy, precision_score, recall_score, f1_score, auc_score]) AS metric_value,
        unnest([0.85, 0.80, 0.75, 0.77, 0.85]::DOUBLE[]) AS required_value
    FROM (${evaluate_models})
)
SELECT * EXCLUDE (auc_score), metric_value >= required_value AS passed,
    bool_and(metric_value >= required_value) OVER (PARTITION BY model_version) AS overall_passed,
    CASE WHEN auc_score >= 0.9 THEN 'excellent' WHEN auc_score >= 0.8 THEN 'good'
        WHEN auc_score >= 0.7 THEN 'fair' ELSE 'poor' END AS auc_grade
FROM metrics
