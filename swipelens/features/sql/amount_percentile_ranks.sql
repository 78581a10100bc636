SELECT row_id,
    CASE WHEN amt IS NOT NULL THEN
        (rank() OVER (ORDER BY amt) + count(amt) OVER (ORDER BY amt)) / 2 / count(amt) OVER ()
    END AS amt_percentile,
    CASE WHEN amt IS NULL OR category IS NULL OR count(*) OVER (PARTITION BY category) = 1 THEN 0.5
        ELSE (rank() OVER peers + count(amt) OVER peers) / 2
            / count(amt) OVER (PARTITION BY category)
    END AS amt_percentile_in_category
FROM card_transactions
WINDOW peers AS (PARTITION BY category ORDER BY amt)
