WITH cells AS (
    SELECT coalesce(row_id::VARCHAR, '') AS id,
        unnest(['amt', 'city_pop', 'is_fraud', 'lat', 'long', 'merch_lat', 'merch_long', 'hour',
            'month', 'distance_km', 'age']) AS name,
        unnest([amt, city_pop, is_fraud, lat, long, merch_lat, merch_long, hour(paid_at),
            month(paid_at), distance, age]) AS x
    FROM (
        SELECT *, coalesce(stated_age, median(stated_age) OVER ()) AS age
        FROM (${measured_transactions}) UNION ALL BY NAME SELECT NULL AS row_id
    )
), pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS pair_count,
        CASE WHEN count(DISTINCT a.x) FILTER (b.x IS NOT NULL) > 1
            AND count(DISTINCT b.x) FILTER (a.x IS NOT NULL) > 1 THEN corr(a.x, b.x) END
            AS correlation,
        'is_fraud' IN (a.name, b.name) AND correlation IS NOT NULL AS ranked
    FROM cells a JOIN cells b ON a.id = b.id AND a.name < b.name GROUP BY a.name, b.name
)
SELECT * EXCLUDE (ranked), coalesce(abs(correlation) > 0.7, false) AS is_strong,
    if(ranked, row_number() OVER (PARTITION BY ranked ORDER BY round(abs(correlation), 12) DESC,
        if(column_a = 'is_fraud', column_b, column_a)), NULL)::INTEGER AS fraud_rank
FROM pairs
