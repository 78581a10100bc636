SELECT transaction_id,
    (row_number() OVER (ORDER BY prediction_timestamp DESC, id DESC))::INTEGER AS recency_rank,
    prediction_timestamp, amount, merchant_name, category, fraud_probability, is_fraud, risk_level,
    processing_time_ms
FROM (${aged_predictions}) WHERE age < INTERVAL 24 HOUR QUALIFY recency_rank <= 50
