WITH grouped AS (
    SELECT amt, unnest(['is_fraud', 'category']) AS dimension,
        unnest([is_fraud::VARCHAR, category]) AS group_value
    FROM card_transactions WHERE amt IS NOT NULL
), boxed AS (
    SELECT *, quantile_cont(amt, 0.25) OVER g AS q1, median(amt) OVER g AS median_amount,
        quantile_cont(amt, 0.75) OVER g AS q3,
        amt BETWEEN round(q1 - 1.5 * (q3 - q1), 6) AND round(q3 + 1.5 * (q3 - q1), 6) AS inside
    FROM grouped WHERE group_value IS NOT NULL WINDOW g AS (PARTITION BY dimension, group_value)
)
SELECT dimension, group_value, count(*) AS amount_count, q1, median_amount, q3,
    min(amt) FILTER (inside) AS lower_whisker, max(amt) FILTER (inside) AS upper_whisker,
    count(*) FILTER (NOT inside) AS outlier_count
FROM boxed GROUP BY ALL
