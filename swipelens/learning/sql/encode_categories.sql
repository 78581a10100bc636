WITH cells AS (
    SELECT row_id, trans_date_trans_time < '2024-09-01' AS trains,
        unnest(['merchant', 'category', 'gender', 'state']) AS name,
        unnest([merchant, category, gender, state]) AS v
    FROM card_transactions
), codes AS (
    SELECT name, v, (row_number() OVER (PARTITION BY name ORDER BY v) - 1)::INTEGER AS code
    FROM cells WHERE trains AND v IS NOT NULL GROUP BY name, v
)
SELECT row_id, coalesce(max(code) FILTER (name = 'merchant'), -1) AS merchant_code,
    coalesce(max(code) FILTER (name = 'category'), -1) AS category_code,
    coalesce(max(code) FILTER (name = 'gender'), -1) AS gender_code,
    coalesce(max(code) FILTER (name = 'state'), -1) AS state_code
FROM cells LEFT JOIN codes USING (name, v) GROUP BY row_id
