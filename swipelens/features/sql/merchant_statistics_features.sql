WITH merchants AS (
    SELECT merchant, count(amt)::DOUBLE AS merchant_amt_count, avg(amt) AS merchant_amt_mean,
        stddev_samp(amt) AS merchant_amt_std,
        coalesce(sum(is_fraud), 0)::DOUBLE AS merchant_fraud_sum,
        avg(is_fraud) AS merchant_fraud_mean, avg(distance) AS merchant_distance_mean
    FROM (${measured_transactions}) GROUP BY merchant
)
SELECT row_id, coalesce(COLUMNS('^merchant_'), median(COLUMNS('^merchant_')) OVER ())
FROM card_transactions LEFT JOIN merchants USING (merchant)
