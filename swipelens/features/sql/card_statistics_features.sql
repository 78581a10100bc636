WITH cards AS (
    SELECT cc_num, count(amt)::DOUBLE AS card_amt_count, avg(amt) AS card_amt_mean,
        stddev_samp(amt) AS card_amt_std, min(amt) AS card_amt_min, max(amt) AS card_amt_max,
        coalesce(sum(amt), 0) AS card_amt_sum, avg(distance) AS card_distance_mean,
        stddev_samp(distance) AS card_distance_std,
        coalesce(sum(is_fraud), 0)::DOUBLE AS card_fraud_sum, avg(is_fraud) AS card_fraud_mean
    FROM (${measured_transactions}) GROUP BY cc_num
)
SELECT row_id, coalesce(COLUMNS('^card_'), median(COLUMNS('^card_')) OVER ())
FROM card_transactions LEFT JOIN cards USING (cc_num)
