WITH cards AS (
    SELECT row_id, count(*) OVER past AS n, avg(amt) OVER past AS mean,
        stddev_samp(amt) OVER past AS std, max(amt) OVER past AS largest,
        avg(is_fraud) OVER past AS rate
    FROM card_transactions WHERE cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL
    WINDOW past AS (PARTITION BY cc_num ORDER BY trans_date_trans_time, row_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), merchants AS (
    SELECT row_id, count(*) OVER past AS n, avg(amt) OVER past AS mean,
        avg(is_fraud) OVER past AS rate
    FROM card_transactions WHERE merchant IS NOT NULL AND trans_date_trans_time IS NOT NULL
    WINDOW past AS (PARTITION BY merchant ORDER BY trans_date_trans_time, row_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT row_id, coalesce(c.n, 0) AS card_prior_count, c.mean AS card_prior_amt_mean,
    c.std AS card_prior_amt_std, c.largest AS card_prior_amt_max, c.rate AS card_prior_fraud_rate,
    coalesce(m.n, 0) AS merchant_prior_count, m.mean AS merchant_prior_amt_mean,
    m.rate AS merchant_prior_fraud_rate
FROM card_transactions LEFT JOIN cards c USING (row_id) LEFT JOIN merchants m USING (row_id)
