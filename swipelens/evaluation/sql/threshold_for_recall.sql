WITH chosen AS (
    SELECT model_version, coalesce(max(threshold) FILTER (recall_score >= 0.95), 0.1) AS cut,
        max(recall_score) > 0 AS target_met
    FROM (${score_curve_points}) GROUP BY model_version
)
SELECT model_version, cut AS threshold, target_met, count(*) FILTER (p >= cut) AS flagged_count,
    coalesce(avg((p >= cut)::INTEGER) FILTER (is_fraud = 1), 0) AS recall_score,
    coalesce(avg(is_fraud) FILTER (p >= cut), 0) AS precision_score
FROM chosen JOIN (${usable_scores}) USING (model_version) GROUP BY ALL
