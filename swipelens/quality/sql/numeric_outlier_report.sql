WITH cells AS (
    SELECT unnest(['amt', 'lat', 'long', 'city_pop', 'unix_time', 'merch_lat', 'merch_long',
            'is_fraud']) AS column_name,
        unnest([amt, lat, long, city_pop, unix_time, merch_lat, merch_long, is_fraud]) AS x
    FROM (FROM card_transactions UNION ALL BY NAME SELECT NULL AS row_id)
), described AS (
    SELECT column_name, count(x) AS value_count, avg(x) AS mean_value,
        stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
        median(x) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value,
        round(q1 - 1.5 * (q3 - q1), 6) AS lower_bound, round(q3 + 1.5 * (q3 - q1), 6) AS upper_bound
    FROM cells GROUP BY column_name
), counted AS (
    SELECT described.*, count(*) FILTER (x < lower_bound OR x > upper_bound) AS outlier_count
    FROM described JOIN cells USING (column_name) GROUP BY ALL
)
SELECT *, 100 * outlier_count / (SELECT nullif(count(*), 0) FROM card_transactions) AS outlier_pct
FROM counted
