WITH cells AS (
    SELECT unnest(['is_fraud', 'category', 'state']) AS column_name,
        unnest([is_fraud::VARCHAR, category, state]) AS column_value
    FROM card_transactions
)
SELECT column_name, column_value, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS row_share,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value))::INTEGER
        AS value_rank
FROM cells WHERE column_value IS NOT NULL
GROUP BY column_name, column_value QUALIFY column_name <> 'state' OR value_rank <= 10
