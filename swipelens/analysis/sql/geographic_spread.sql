WITH members AS (
    SELECT *, unnest(['all', if(is_fraud = 1, 'fraud', NULL), if(is_fraud = 0, 'legitimate', NULL),
        if(distance < 10, 'near', NULL), if(distance > 100, 'far', NULL)]) AS segment
    FROM (${measured_transactions}) WHERE lat IS NOT NULL AND long IS NOT NULL
), described AS (
    SELECT segment, count(row_id) AS row_count, min(lat) AS lat_min, max(lat) AS lat_max,
        avg(lat) AS lat_mean, min(long) AS long_min, max(long) AS long_max, avg(long) AS long_mean,
        sqrt(var_pop(lat) + var_pop(long)) AS spread, avg(distance) AS avg_distance,
        max(distance) AS max_distance, avg(is_fraud) FILTER (is_fraud IN (0, 1)) AS fraud_rate
    FROM (SELECT unnest(['all', 'fraud', 'legitimate', 'near', 'far']) AS segment)
    LEFT JOIN members USING (segment) GROUP BY segment
)
SELECT segment, coalesce(COLUMNS(* EXCLUDE (segment)), 0) FROM described
