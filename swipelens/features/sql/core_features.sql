SELECT row_id,
    CASE WHEN amt > -1 THEN ln(1 + amt) END AS amt_log,
    CASE WHEN amt >= 0 THEN sqrt(amt) END AS amt_sqrt,
    (amt - avg(amt) OVER ()) / nullif(stddev_samp(amt) OVER (), 0) AS amt_zscore,
    CASE WHEN city_pop > -1 THEN ln(1 + city_pop) END AS city_pop_log,
    (city_pop - avg(city_pop) OVER ()) / nullif(stddev_samp(city_pop) OVER (), 0)
        AS city_pop_zscore,
    if(amt > (SELECT round(quantile_cont(amt, 0.9), 9) FROM card_transactions), 1, 0)
        AS is_high_amount,
    if(amt = floor(amt), 1, 0) AS is_round_amount,
    if(city_pop > (SELECT round(quantile_cont(city_pop, 0.8), 6) FROM card_transactions), 1, 0)
        AS is_large_city,
    if(gender = 'M', 1, 0) AS gender_m,
    if(gender = 'F', 1, 0) AS gender_f,
    CASE WHEN lower(category) IN ('grocery_pos', 'grocery_net') THEN 1
        WHEN lower(category) = 'gas_transport' THEN 2
        WHEN lower(category) IN ('misc_net', 'misc_pos') THEN 3
        WHEN lower(category) = 'entertainment' THEN 4 ELSE 0 END AS category_risk,
    if(state IN ('CA', 'FL', 'TX', 'NY'), 1, 0) AS state_high_risk
FROM card_transactions
