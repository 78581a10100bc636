WITH counted AS (
    SELECT model_version, percent, count(*) AS n,
        count(*) FILTER (p > percent / 100 AND is_fraud = 1) AS tp,
        count(*) FILTER (p > percent / 100 AND is_fraud = 0) AS fp,
        count(*) FILTER (p <= percent / 100 AND is_fraud = 1) AS fn
    FROM (SELECT *, unnest(range(10, 100, 5)) AS percent FROM (${usable_scores})) GROUP BY ALL
)
SELECT model_version, (percent / 100)::DECIMAL(3, 2) AS threshold, tp, fp, fn,
    if(tp = 0 OR tp + fp = n, 0, tp / (tp + fp)) AS precision_score,
    if(tp = 0 OR tp + fp = n, 0, tp / (tp + fn)) AS recall_score,
    if(tp = 0 OR tp + fp = n, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_score,
    row_number() OVER (PARTITION BY model_version ORDER BY f1_score DESC, percent) = 1 AS is_best
FROM counted
