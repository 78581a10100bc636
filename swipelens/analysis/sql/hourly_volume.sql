SELECT hour_start, hour(hour_start)::INTEGER AS hour,
    (isodow(hour_start) - 1)::INTEGER AS day_of_week, count(*) AS transaction_count,
    count(*) FILTER (is_fraud = 1) AS fraud_count
FROM (
    SELECT date_trunc('hour', make_timestamp(unix_time * 1000000)) AS hour_start, is_fraud
    FROM card_transactions WHERE unix_time IS NOT NULL
)
GROUP BY hour_start
