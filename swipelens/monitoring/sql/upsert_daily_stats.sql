WITH fresh AS (
    SELECT prediction_timestamp::DATE AS stat_date, count(*) AS total_transactions,
        count(*) FILTER (is_fraud) AS total_frauds,
        (round(10000 * total_frauds / count(*)) / 10000)::DECIMAL(5, 4) AS fraud_rate,
        (round(sum(amount * 100) / count(*)) / 100)::DECIMAL(10, 2) AS avg_amount,
        round(avg(processing_time_ms))::INTEGER AS avg_processing_time_ms
    FROM realtime_predictions WHERE prediction_timestamp IS NOT NULL GROUP BY 1
)
SELECT *, if(stat_date IN (SELECT stat_date FROM daily_stats), 'updated', 'inserted') AS row_action
FROM fresh
UNION ALL
SELECT * EXCLUDE (id, last_updated), 'kept' FROM daily_stats ANTI JOIN fresh USING (stat_date)
WHERE stat_date IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY stat_date)
