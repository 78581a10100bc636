WITH checked AS (
    SELECT unnest(['amt', 'lat', 'long', 'city_pop', 'cc_num']) AS column_name,
        unnest([amt, lat, long, city_pop, length(cc_num)]) AS x,
        unnest([0.01, -90, -180, 1, 13]::DOUBLE[]) AS lowest,
        unnest([10000, 90, 180, 50000000, 19]) AS highest
    FROM card_transactions
)
SELECT column_name,
    CASE WHEN x IS NULL THEN 'missing'
        WHEN x < lowest THEN if(column_name = 'cc_num', 'too_short', 'below_minimum')
        ELSE if(column_name = 'cc_num', 'too_long', 'above_maximum') END AS rule_name,
    count(*) AS violation_count
FROM checked WHERE x IS NULL OR x < lowest OR x > highest
GROUP BY ALL
