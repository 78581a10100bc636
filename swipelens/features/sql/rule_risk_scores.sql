WITH conditions AS (
    SELECT row_id, distance, hour(paid_at) = 23 OR hour(paid_at) <= 5 AS night,
        isodow(paid_at) >= 6 AS weekend,
        amt > (SELECT round(quantile_cont(amt, 0.9), 9) FROM card_transactions) AS large,
        amt > (SELECT round(quantile_cont(amt, 0.95), 9) FROM card_transactions) AS very_large
    FROM (${measured_transactions})
)
SELECT row_id,
    (CASE WHEN very_large THEN 0.8 WHEN large THEN 0.5 ELSE 0.1 END)::DOUBLE AS amount_risk,
    (if(night, 0.8, 0) + if(weekend, 0.2, 0))::DOUBLE AS time_risk,
    (CASE WHEN distance > 200 THEN 0.6 WHEN distance > 100 THEN 0.4 ELSE 0.1 END)::DOUBLE
        AS location_risk,
    0.4 * amount_risk + 0.3 * time_risk + 0.3 * location_risk AS composite_risk_score,
    (if(night, 0.3, 0) + if(large, 0.4, 0) + if(distance > 100, 0.3, 0))::DOUBLE AS risk_score
FROM conditions
