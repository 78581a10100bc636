-- The cleaned transactions with all their columns.
WITH distinct_rows AS (
    SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM card_transactions GROUP BY ALL
), kept AS MATERIALIZED (
    SELECT * FROM distinct_rows
    QUALIFY trans_num IS NULL OR row_id = min(row_id) OVER (PARTITION BY trans_num)
), filled AS (
    SELECT * REPLACE (
        coalesce(amt, median(amt) OVER ()) AS amt,
        coalesce(lat, if(10 * count(lat) OVER () > 9 * count(*) OVER (),
            median(lat) OVER (), NULL)) AS lat,
        coalesce(long, if(10 * count(long) OVER () > 9 * count(*) OVER (),
            median(long) OVER (), NULL)) AS long,
        coalesce(merch_lat, if(10 * count(merch_lat) OVER () > 9 * count(*) OVER (),
            median(merch_lat) OVER (), NULL)) AS merch_lat,
        coalesce(merch_long, if(10 * count(merch_long) OVER () > 9 * count(*) OVER (),
            median(merch_long) OVER (), NULL)) AS merch_long,
        coalesce(gender, (SELECT gender FROM kept WHERE gender IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'unknown') AS gender,
        coalesce(category, (SELECT category FROM kept WHERE category IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'unknown') AS category,
        coalesce(state, (SELECT state FROM kept WHERE state IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'unknown') AS state
    ) FROM kept
), fixed AS MATERIALIZED (
    SELECT * REPLACE (
        abs(amt) AS amt,
        upper(regexp_replace(gender, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS gender,
        upper(regexp_replace(category, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS category,
        upper(regexp_replace(state, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS state
    ) FROM filled
    WHERE coalesce(abs(lat) <= 90, true) AND coalesce(abs(long) <= 180, true)
), quartiles AS (
    SELECT quantile_cont(amt, 0.25) AS q1, quantile_cont(amt, 0.75) AS q3 FROM fixed
)
SELECT * REPLACE (if(amt IS NULL, NULL, least(
    greatest(amt, (SELECT round(q1 - 1.5 * (q3 - q1), 6) FROM quartiles)),
    (SELECT round(q3 + 3 * (q3 - q1), 6) FROM quartiles))) AS amt)
FROM fixed
