SELECT row_id,
    if(cc_num IS NULL, NULL, (epoch_us(paid_at)
        - lag(epoch_us(paid_at)) OVER (card ORDER BY paid_at, row_id)) / 3600000000)
        AS transaction_time,
    if(cc_num IS NULL, NULL, stddev_samp(amt) OVER card) AS transaction_std,
    if(cc_num IS NULL, NULL, avg(amt) OVER card) AS transaction_avg,
    (2025 - year(born))::INTEGER AS age, day(paid_at)::INTEGER AS day,
    month(paid_at)::INTEGER AS month, hour(paid_at)::INTEGER AS hour
FROM (${measured_transactions})
WINDOW card AS (PARTITION BY cc_num)
