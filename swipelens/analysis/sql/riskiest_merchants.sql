WITH eligible AS (
    SELECT merchant, count(*) AS transaction_count, sum(is_fraud)::BIGINT AS fraud_count,
        fraud_count / transaction_count AS fraud_rate, avg(amt) AS avg_amount
    FROM card_transactions WHERE is_fraud IN (0, 1) AND merchant IS NOT NULL
    GROUP BY merchant HAVING count(*) >= 5
)
SELECT *, (row_number() OVER (ORDER BY fraud_rate DESC, merchant))::INTEGER AS risk_rank,
    count(*) OVER () AS eligible_merchants,
    count(*) FILTER (fraud_count > 0) OVER () AS merchants_with_fraud,
    avg(fraud_rate) OVER () AS mean_merchant_rate
FROM eligible QUALIFY risk_rank <= 20
