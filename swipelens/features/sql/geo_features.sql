SELECT row_id, distance AS customer_merchant_distance,
    111 * sqrt((lat - merch_lat) ** 2 + (long - merch_long) ** 2) AS planar_distance,
    CASE WHEN distance > 1000 THEN 'very_far' WHEN distance > 200 THEN 'far'
        WHEN distance > 50 THEN 'medium' WHEN distance > 10 THEN 'close'
        WHEN distance > 0 THEN 'very_close' END AS distance_category,
    if(distance < 10, 1, 0) AS is_very_close,
    if(distance < 50, 1, 0) AS is_local,
    if(distance > 200, 1, 0) AS is_distant,
    if(left(zip, 3) = left(merch_zipcode, 3), 1, 0) AS same_zip_prefix,
    if(state = left(merch_zipcode, 2), 1, 0) AS same_state,
    (if(distance > 100, 0.4, 0) + if(same_state = 0, 0.3, 0) + if(city_pop < 10000, 0.3, 0))::DOUBLE
        AS location_risk_score
FROM (${measured_transactions})
