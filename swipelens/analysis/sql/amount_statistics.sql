WITH described AS (
    SELECT segment, count(amt) AS amount_count, avg(amt) AS mean_amount,
        stddev_pop(amt) AS std_amount, min(amt) AS min_amount, quantile_cont(amt, 0.25) AS q25,
        median(amt) AS median_amount, quantile_cont(amt, 0.75) AS q75, max(amt) AS max_amount
    FROM (VALUES ('all', NULL), ('fraud', 1), ('legitimate', 0)) segments(segment, class)
    LEFT JOIN card_transactions ON class IS NULL OR class = is_fraud
    GROUP BY segment
)
SELECT segment, coalesce(COLUMNS(* EXCLUDE (segment)), 0) FROM described
