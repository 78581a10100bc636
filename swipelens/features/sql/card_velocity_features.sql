WITH timed AS (
    SELECT row_id, t, lag(t) OVER (PARTITION BY cc_num ORDER BY t, row_id) AS previous,
        count(*) OVER (PARTITION BY cc_num ORDER BY t
            RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS last_hour,
        count(*) OVER (PARTITION BY cc_num ORDER BY t
            RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS last_day
    FROM (SELECT row_id, cc_num, trans_date_trans_time AS t FROM card_transactions)
    WHERE cc_num IS NOT NULL AND t IS NOT NULL
)
SELECT row_id, previous AS prev_transaction_time,
    coalesce((epoch_us(t) - epoch_us(previous)) / 3600000000, 24) AS time_since_last_transaction,
    if(t - previous < INTERVAL 1 HOUR, 1, 0) AS is_rapid_transaction,
    if(t - previous < INTERVAL 6 MINUTE, 1, 0) AS is_very_rapid,
    coalesce(last_hour, 0) AS transactions_last_hour, coalesce(last_day, 0) AS transactions_last_day
FROM card_transactions LEFT JOIN timed USING (row_id)
