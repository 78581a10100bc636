-- One row per message, with its transaction as JSON and the numeric members as numbers.
WITH parsed AS (
    SELECT DISTINCT message_id, channel_name, received_at,
        if(json_valid(payload), payload, 'null')::JSON AS body
    FROM stream_messages
), members AS (
    SELECT *, json_type(body) = 'OBJECT' AS readable,
        coalesce(json_type(body, '$.transaction') = 'OBJECT', false) AS has_transaction,
        json_extract(body, '$.transaction') AS sent,
        list_transform(
            json_extract_string(
                sent, ['amt', 'lat', 'long', 'city_pop', 'merch_lat', 'merch_long']),
            lambda f: if(regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(f AS DOUBLE)), try_cast(f AS DOUBLE), NULL)
        ) AS numbers
    FROM parsed
)
SELECT *, numbers[1] AS amt, numbers[2] AS lat, numbers[3] AS long, numbers[4] AS city_pop,
    numbers[5] AS merch_lat, numbers[6] AS merch_long
FROM members
