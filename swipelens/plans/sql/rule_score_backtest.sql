WITH levels AS (
    SELECT composite_risk_score::DECIMAL(3, 2) AS score, count(*) AS n,
        count(*) FILTER (is_fraud = 1) AS frauds, sum(amt) FILTER (is_fraud = 1) AS lost
    FROM (${prepare_transactions})
    JOIN (SELECT row_id, is_fraud FROM card_transactions) USING (row_id)
    WHERE is_fraud IN (0, 1) GROUP BY 1
)
SELECT score, n AS transaction_count, frauds AS fraud_count, frauds / n AS fraud_rate,
    (sum(n) OVER above)::BIGINT AS flagged_count,
    sum(frauds) OVER above / sum(n) OVER above AS precision_score,
    coalesce(sum(frauds) OVER above / nullif(sum(frauds) OVER (), 0), 0) AS recall_score,
    coalesce(sum(lost) OVER above, 0) AS fraud_amount_caught
FROM levels WINDOW above AS (ORDER BY score DESC)
