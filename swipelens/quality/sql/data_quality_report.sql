WITH sized AS (
    SELECT total_records AS n, duplicate_records,
        (SELECT list_sum(list_value(*COLUMNS(*)))
            FROM (SELECT count(COLUMNS(* EXCLUDE (row_id))) FROM card_transactions)) AS filled,
        (SELECT list(outlier_count) FROM (${numeric_outlier_report})) AS outliers,
        (SELECT count(DISTINCT column_name) FROM (${business_rule_violations})) AS violating
    FROM (${quality_dimensions}) WHERE total_records > 0
), measured AS (
    SELECT n AS total_rows,
        ((20000 * (23 * n - filled) + 23 * n) // (46 * n)) / 100 AS missing_pct,
        ((20000 * duplicate_records + n) // (2 * n)) / 100 AS duplicate_pct,
        violating::INTEGER AS violating_columns,
        list_transform(outliers, lambda k: ((20000 * k + n) // (2 * n)) / 100) AS shares,
        len(list_filter(shares, lambda s: s > 10))::INTEGER AS outlier_columns,
        round(100 - least(2 * missing_pct, 30) - least(1.5 * duplicate_pct, 20)
            - least(5 * violating_columns, 25) - least(10 * outlier_columns, 25), 6)
            AS quality_score
    FROM sized
)
SELECT * EXCLUDE (shares), list_filter([
    if(missing_pct > 5, 'impute', NULL), if(duplicate_pct > 1, 'deduplicate', NULL),
    if(violating_columns > 0, 'validate', NULL), if(list_max(shares) > 15, 'review_outliers', NULL),
    CASE WHEN quality_score < 70 THEN 'clean' WHEN quality_score < 85 THEN 'improve' END
], lambda r: r IS NOT NULL) AS recommendations
FROM measured
