SELECT count(*) AS total_transactions, count(*) FILTER (is_fraud = 1) AS fraud_transactions,
    if(count(*) = 0, 0, fraud_transactions / count(*)) AS fraud_rate,
    coalesce(sum(amt), 0) AS total_volume,
    coalesce(sum(amt) FILTER (is_fraud = 1), 0) AS fraud_volume,
    coalesce(avg(amt) FILTER (is_fraud = 1), 0) AS avg_fraud_amount,
    avg(amt) FILTER (is_fraud = 0) AS avg_normal_amount,
    if(total_volume > 0, fraud_volume / total_volume, 0) AS fraud_amount_ratio,
    '$' || format('{:,.2f}', fraud_volume) AS fraud_volume_text
FROM card_transactions
