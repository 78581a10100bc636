SELECT transaction_id,
    (row_number() OVER (ORDER BY prediction_timestamp DESC, id DESC))::INTEGER AS recency_rank,
    prediction_timestamp, amount, merchant_name, category, fraud_probability, risk_level, lat, long
FROM (${flagged_places}) WHERE prediction_timestamp IS NOT NULL QUALIFY recency_rank <= 200
