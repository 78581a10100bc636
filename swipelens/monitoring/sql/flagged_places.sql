-- The predictions flagged as fraud, with the holder's coordinates.
SELECT *, place[1] AS lat, place[2] AS long
FROM (
    SELECT *, list_transform(
        json_extract_string(if(json_valid(transaction_data), transaction_data, '{}'),
            ['lat', 'long']),
        lambda f: if(regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(f AS DOUBLE)), try_cast(f AS DOUBLE), NULL)) AS place
    FROM realtime_predictions WHERE is_fraud
)
