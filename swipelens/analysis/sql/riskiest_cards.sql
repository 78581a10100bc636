SELECT cc_num, count(*) AS transaction_count, sum(is_fraud)::BIGINT AS fraud_count,
    fraud_count / transaction_count AS fraud_rate,
    (row_number() OVER (ORDER BY fraud_rate DESC, cc_num))::INTEGER AS risk_rank
FROM card_transactions WHERE is_fraud IN (0, 1) AND cc_num IS NOT NULL
GROUP BY cc_num QUALIFY risk_rank <= 20
