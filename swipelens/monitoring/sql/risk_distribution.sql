SELECT risk_level, count(*) AS prediction_count, avg(amount) AS avg_amount,
    avg(fraud_probability) AS avg_probability,
    (row_number() OVER (ORDER BY avg_probability DESC, risk_level))::INTEGER AS level_rank
FROM (${aged_predictions}) WHERE age < INTERVAL 1 HOUR GROUP BY risk_level
