WITH cleaned AS MATERIALIZED (${cleaned_rows})
FROM (
    WITH card_transactions AS (FROM cleaned)
    SELECT * EXCLUDE (planar_distance, distance_category, day_of_month, month, quarter,
        is_month_start, is_mid_month, is_month_end, month_sin, month_cos, age_category, risk_score)
    FROM (SELECT row_id, amt, category FROM card_transactions)
    JOIN (${core_features}) USING (row_id)
    JOIN (${amount_percentile_ranks}) USING (row_id)
    JOIN (${geo_features}) USING (row_id)
    JOIN (${time_features}) USING (row_id)
    JOIN (${age_features}) USING (row_id)
    JOIN (${rule_risk_scores}) USING (row_id)
)
