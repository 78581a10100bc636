WITH models AS (
    FROM model_registry WHERE promoted_at IS NOT NULL
    QUALIFY model_id = max(model_id) OVER (PARTITION BY promoted_at)
), scored AS (
    SELECT message_id, model_version, coalesce(intercept, 0) + coalesce(list_sum(list_transform(
        terms, lambda term: term.weight * CASE term.feature
            WHEN 'amt' THEN amt
            WHEN 'amt_log' THEN ln(1 + amt)
            WHEN 'city_pop_log' THEN ln(if(city_pop > -1, 1 + city_pop, 1))
            WHEN 'customer_merchant_distance' THEN 2 * 6371 * asin(sqrt(least(1, greatest(0,
                sin(radians(merch_lat - lat) / 2) ** 2 + cos(radians(lat))
                    * cos(radians(merch_lat)) * sin(radians(merch_long - long) / 2) ** 2))))
            WHEN 'hour' THEN hour(received_at)
            WHEN 'is_night' THEN if(hour(received_at) NOT BETWEEN 6 AND 22, 1, 0) END)), 0) AS z
    FROM (${decoded_requests}) ASOF LEFT JOIN models ON received_at >= promoted_at
    WHERE amt > 0
)
SELECT message_id, model_version,
    if(model_version IS NULL, NULL, 1 / (1 + exp(least(-z, 709)))) AS fraud_probability,
    fraud_probability > 0.5 AS is_fraud
FROM scored
