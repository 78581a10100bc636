WITH records AS (
    SELECT *, list_transform(fields, lambda f: if(
        regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(f AS DOUBLE)),
        try_cast(f AS DOUBLE), NULL)) AS numbers,
        list_transform(numbers, lambda n: if(n = floor(n), n, NULL)) AS wholes,
        fields[list_position(header, 'trans_date_trans_time')] AS time_text
    FROM (${delivered_lines}) WHERE NOT is_header
)
SELECT line_id, file_name,
    if(regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'),
        try_cast(time_text AS TIMESTAMP), NULL) AS trans_date_trans_time,
    fields[list_position(header, 'cc_num')] AS cc_num,
    fields[list_position(header, 'merchant')] AS merchant,
    fields[list_position(header, 'category')] AS category,
    numbers[list_position(header, 'amt')] AS amt,
    fields[list_position(header, 'first')] AS first_name,
    fields[list_position(header, 'last')] AS last_name,
    fields[list_position(header, 'gender')] AS gender,
    fields[list_position(header, 'street')] AS street,
    fields[list_position(header, 'city')] AS city,
    fields[list_position(header, 'state')] AS state,
    fields[list_position(header, 'zip')] AS zip,
    numbers[list_position(header, 'lat')] AS lat,
    numbers[list_position(header, 'long')] AS long,
    try_cast(wholes[list_position(header, 'city_pop')] AS BIGINT) AS city_pop,
    fields[list_position(header, 'job')] AS job,
    fields[list_position(header, 'dob')] AS dob,
    fields[list_position(header, 'trans_num')] AS trans_num,
    try_cast(wholes[list_position(header, 'unix_time')] AS BIGINT) AS unix_time,
    numbers[list_position(header, 'merch_lat')] AS merch_lat,
    numbers[list_position(header, 'merch_long')] AS merch_long,
    try_cast(wholes[list_position(header, 'is_fraud')] AS INTEGER) AS is_fraud,
    fields[list_position(header, 'merch_zipcode')] AS merch_zipcode
FROM records
