WITH classes AS (
    SELECT model_version, report_line, count(*) FILTER (is_fraud = class) AS support,
        coalesce(avg((is_fraud = class)::INTEGER) FILTER (said = class), 0) AS precision_score,
        coalesce(avg((said = class)::INTEGER) FILTER (is_fraud = class), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
            AS f1_score
    FROM (
        SELECT *, (p > 0.5)::INTEGER AS said, unnest(['legitimate', 'fraud']) AS report_line,
            unnest([0, 1]) AS class
        FROM (${usable_scores})
    )
    GROUP BY model_version, report_line
)
FROM classes
UNION ALL
SELECT model_version, 'macro_avg', sum(support)::BIGINT, avg(precision_score), avg(recall_score),
    avg(f1_score)
FROM classes GROUP BY model_version
UNION ALL
SELECT model_version, 'weighted_avg', sum(support)::BIGINT, weighted_avg(precision_score, support),
    weighted_avg(recall_score, support), weighted_avg(f1_score, support)
FROM classes GROUP BY model_version
