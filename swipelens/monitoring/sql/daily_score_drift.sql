WITH days AS (
    SELECT DISTINCT ON (d) d AS prediction_date, count(*) OVER today AS prediction_count,
        avg(p) OVER today AS day_mean, stddev_pop(p) OVER today AS day_std,
        avg(p) OVER earlier AS baseline_mean, stddev_pop(p) OVER earlier AS baseline_std
    FROM (
        SELECT prediction_timestamp::DATE AS d, fraud_probability::DOUBLE AS p
        FROM realtime_predictions WHERE prediction_timestamp IS NOT NULL
    )
    WINDOW today AS (PARTITION BY d),
        earlier AS (ORDER BY d RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT *, least(1, coalesce((abs(day_mean - baseline_mean) + abs(day_std - baseline_std)) / 2, 0))
    AS drift_score, drift_score > 0.2 AS drifted
FROM days
