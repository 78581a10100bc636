SELECT category, count(*) AS transaction_count, sum(is_fraud)::BIGINT AS fraud_count,
    transaction_count - fraud_count AS legit_count, fraud_count / transaction_count AS fraud_rate,
    avg(amt) AS avg_amount, median(amt) AS median_amount,
    (row_number() OVER (ORDER BY fraud_rate DESC, category))::INTEGER AS risk_rank
FROM card_transactions WHERE is_fraud IN (0, 1) AND category IS NOT NULL
GROUP BY category
