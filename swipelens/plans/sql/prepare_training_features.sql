WITH cleaned AS MATERIALIZED (${cleaned_rows})
FROM (
    WITH card_transactions AS (FROM cleaned)
    SELECT row_id, is_fraud, amt, amt_percentile, card_amt_count, card_amt_mean, card_amt_std,
        card_distance_mean, card_fraud_mean, merchant_amt_count, merchant_amt_mean,
        merchant_amt_std, merchant_fraud_mean, time_since_last_transaction, is_rapid_transaction,
        transactions_last_hour, transactions_last_day, composite_risk_score
    FROM card_transactions
    JOIN (${amount_percentile_ranks}) USING (row_id)
    JOIN (${card_statistics_features}) USING (row_id)
    JOIN (${merchant_statistics_features}) USING (row_id)
    JOIN (${card_velocity_features}) USING (row_id)
    JOIN (${rule_risk_scores}) USING (row_id)
)
