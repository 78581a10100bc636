WITH complete AS (
    SELECT row_id, is_fraud, trans_date_trans_time < '2024-09-01' AS is_training,
        amt, lat, long, city_pop::DOUBLE AS city_pop
    FROM card_transactions
    WHERE trans_date_trans_time IS NOT NULL AND amt + lat + long + city_pop IS NOT NULL
), scaled AS (
    SELECT row_id, is_fraud, is_training, name,
        (x - min(fitted) OVER c) / coalesce(nullif(max(fitted) OVER c - min(fitted) OVER c, 0), 1)
            AS minmax,
        (x - avg(fitted) OVER c) / coalesce(nullif(stddev_pop(fitted) OVER c, 0), 1) AS standard
    FROM (
        SELECT *, if(is_training, x, NULL) AS fitted
        FROM complete UNPIVOT (x FOR name IN (amt, lat, long, city_pop))
    )
    WINDOW c AS (PARTITION BY name)
)
FROM scaled PIVOT (
    max(minmax) AS minmax, max(standard) AS standard FOR name IN ('amt', 'lat', 'long', 'city_pop')
)
