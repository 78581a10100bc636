SELECT row_id, hour(t)::INTEGER AS hour, (isodow(t) - 1)::INTEGER AS day_of_week,
    day(t)::INTEGER AS day_of_month, month(t)::INTEGER AS month, quarter(t)::INTEGER AS quarter,
    if(isodow(t) >= 6, 1, 0) AS is_weekend,
    if(hour(t) = 23 OR hour(t) <= 5, 1, 0) AS is_night,
    is_night AS is_late_night,
    if(hour(t) BETWEEN 9 AND 17, 1, 0) AS is_business_hours,
    if(hour(t) BETWEEN 6 AND 9, 1, 0) AS is_early_morning,
    if(hour(t) BETWEEN 18 AND 22, 1, 0) AS is_evening,
    if(day(t) <= 3, 1, 0) AS is_month_start,
    if(day(t) BETWEEN 14 AND 16, 1, 0) AS is_mid_month,
    if(day(t) >= 28, 1, 0) AS is_month_end,
    round(sin(2 * pi() * hour(t) / 24), 9) + 0 AS hour_sin,
    round(cos(2 * pi() * hour(t) / 24), 9) + 0 AS hour_cos,
    round(sin(2 * pi() * day_of_week / 7), 9) + 0 AS day_of_week_sin,
    round(cos(2 * pi() * day_of_week / 7), 9) + 0 AS day_of_week_cos,
    round(sin(2 * pi() * month(t) / 12), 9) + 0 AS month_sin,
    round(cos(2 * pi() * month(t) / 12), 9) + 0 AS month_cos
FROM (SELECT row_id, trans_date_trans_time AS t FROM card_transactions)
