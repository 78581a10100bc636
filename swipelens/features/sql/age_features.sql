SELECT row_id, a AS customer_age,
    CASE WHEN a > 65 THEN 'elderly' WHEN a > 50 THEN 'senior' WHEN a > 35 THEN 'middle_aged'
        WHEN a > 25 THEN 'young_adult' WHEN a > 0 THEN 'young' END AS age_category,
    if(a < 25, 1, 0) AS is_young,
    if(a >= 65, 1, 0) AS is_senior,
    if(a >= 25 AND a < 65, 1, 0) AS is_prime_age,
    (CASE WHEN a < 25 THEN 0.3 WHEN a > 70 THEN 0.2 ELSE 0.1 END)::DOUBLE AS age_risk_score
FROM (
    SELECT row_id, coalesce(stated_age, median(stated_age) OVER ()) AS a
    FROM (${measured_transactions})
)
