WITH model AS (
    FROM model_registry WHERE model_status = 'production'
    ORDER BY updated_at DESC, model_id DESC LIMIT 1
), scored AS (
    SELECT row_id, model_version, coalesce(intercept, 0) + coalesce(list_sum(list_transform(
        terms, lambda term: term.weight * CASE term.feature
            WHEN 'amt' THEN amt
            WHEN 'amt_log' THEN ln(if(amt > -1, 1 + amt, 1))
            WHEN 'city_pop_log' THEN ln(if(city_pop > -1, 1 + city_pop, 1))
            WHEN 'customer_merchant_distance' THEN distance
            WHEN 'hour' THEN hour(paid_at)
            WHEN 'is_night' THEN if(hour(paid_at) NOT BETWEEN 6 AND 22, 1, 0) END)), 0) AS z
    FROM (SELECT *, (SELECT model_id FROM model) AS model_id FROM (${measured_transactions}))
    JOIN model USING (model_id)
)
SELECT row_id, 1 / (1 + exp(least(-z, 709))) AS fraud_probability,
    fraud_probability > 0.5 AS predicted_fraud,
    CASE WHEN fraud_probability < 0.3 THEN 'LOW' WHEN fraud_probability < 0.7 THEN 'MEDIUM'
        ELSE 'HIGH' END AS risk_level,
    greatest(fraud_probability, 1 - fraud_probability) AS confidence_score, model_version
FROM scored
