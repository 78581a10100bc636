WITH grouped AS (
    SELECT is_fraud, t,
        unnest(['hour', 'weekday', 'month', 'business_hours', 'overall']) AS dimension,
        unnest([hour(t), isodow(t) - 1, month(t), (hour(t) BETWEEN 9 AND 17)::INTEGER, 0]) AS n
    FROM (SELECT is_fraud, trans_date_trans_time AS t FROM card_transactions)
    WHERE is_fraud IN (0, 1)
)
SELECT dimension, n::INTEGER AS group_no,
    if(dimension = 'weekday', dayname(t), NULL) AS group_label,
    count(*) AS transaction_count, sum(is_fraud)::BIGINT AS fraud_count, avg(is_fraud) AS fraud_rate
FROM grouped WHERE n IS NOT NULL GROUP BY ALL
