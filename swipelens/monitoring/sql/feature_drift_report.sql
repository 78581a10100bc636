WITH sent AS (
    SELECT *, json_extract_string(
        if(json_valid(transaction_data), transaction_data, 'null'),
        ['lat', 'long', 'merch_lat', 'merch_long', 'dob']) AS members
    FROM realtime_predictions WHERE prediction_timestamp IS NOT NULL
), numbered AS (
    SELECT *, list_transform(members,
        lambda f: if(regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(f AS DOUBLE)), try_cast(f AS DOUBLE), NULL)) AS numbers
    FROM sent
), payments AS (
    SELECT NULL::DATE AS day, trans_date_trans_time AS paid_at, amt, category,
        lat, long, merch_lat, merch_long, dob
    FROM card_transactions WHERE trans_date_trans_time < TIMESTAMP '2024-09-01'
    UNION ALL
    SELECT prediction_timestamp::DATE, prediction_timestamp, amount::DOUBLE, category,
        numbers[1], numbers[2], numbers[3], numbers[4], members[5]
    FROM numbered
), measures AS (
    SELECT day, unnest(['amount', 'distance', 'age']) AS feature_name, unnest([
        amt,
        if(lat + long + merch_lat + merch_long IS NULL, NULL,
            2 * 6371 * asin(sqrt(least(1, greatest(0, sin(radians(merch_lat - lat) / 2) ** 2
                + cos(radians(lat)) * cos(radians(merch_lat))
                * sin(radians(merch_long - long) / 2) ** 2))))),
        if(regexp_full_match(dob, '\d{4}-\d\d-\d\d') AND dob >= '0001',
            2025 - year(try_cast(dob AS DATE)), NULL)
    ]) AS value
    FROM payments
), ordered AS (
    SELECT feature_name, list(value ORDER BY value) AS sorted
    FROM measures WHERE day IS NULL AND value IS NOT NULL GROUP BY ALL
), deciles AS (
    SELECT feature_name, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM ordered
), binned AS (
    SELECT day, feature_name,
        if(value IS NULL, NULL, coalesce(len([c FOR c IN cuts IF c < value]), 0)::TEXT) AS bin
    FROM measures LEFT JOIN deciles USING (feature_name)
    UNION ALL SELECT day, 'hour', hour(paid_at)::TEXT FROM payments
    UNION ALL SELECT day, 'category', category FROM payments
), sizes AS (
    SELECT day, count(*) AS size FROM payments GROUP BY day
), differences AS (
    -- Every day is set against the baseline, whose day is null, over a common denominator.
    SELECT live.day, feature_name, live.size, live.size * base.size AS whole,
        abs(sum(if(binned.day IS NULL, -live.size, base.size))) AS apart
    FROM sizes live, sizes base, binned
    WHERE base.day IS NULL AND live.day = coalesce(binned.day, live.day)
    GROUP BY live.day, feature_name, live.size, base.size, bin
)
SELECT day AS prediction_date, feature_name, size AS sample_size,
    (sum(apart) / 2 / whole)::DOUBLE AS drift_score,
    CASE WHEN 5 * sum(apart) > 2 * whole THEN 'high'
        WHEN 5 * sum(apart) > whole THEN 'medium' ELSE 'low' END AS drift_status
FROM differences GROUP BY day, feature_name, size, whole
