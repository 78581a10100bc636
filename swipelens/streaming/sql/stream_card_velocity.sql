WITH histories AS (
    SELECT row_id, t, count(*) OVER past AS prior_count, avg(amt) OVER past AS prior_amt_mean,
        stddev_samp(amt) OVER past AS prior_amt_std, max(t) OVER past AS latest,
        coalesce(list(t) OVER past, []) AS times
    FROM (SELECT row_id, cc_num, amt, epoch_us(trans_date_trans_time) AS t FROM card_transactions)
    WHERE cc_num IS NOT NULL AND t IS NOT NULL
    WINDOW past AS (PARTITION BY cc_num ORDER BY row_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT row_id, prior_count, prior_amt_mean, prior_amt_std, coalesce(t < latest, false) AS is_late,
    if(is_late, NULL, coalesce((t - latest) / 3600000000, 24)) AS time_since_last_transaction,
    if(is_late, NULL, len(list_filter(times, lambda u: u < t AND t - u <= 3600000000)))
        AS transactions_last_hour,
    if(is_late, NULL, len(list_filter(times, lambda u: u < t AND t - u <= 86400000000)))
        AS transactions_last_day
FROM histories
