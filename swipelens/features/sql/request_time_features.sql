WITH stated AS (
    SELECT message_id, received_at, json_extract_string(sent, 'trans_date_trans_time') AS written,
        json_extract_string(sent, 'dob') AS dob
    FROM (${decoded_requests}) WHERE has_transaction
), parsed AS (
    SELECT *,
        CASE WHEN written IS NULL THEN received_at
            WHEN regexp_full_match(written,
                '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(written[:19] AS TIMESTAMP) END AS t,
        if(regexp_full_match(dob, '\d{4}-\d\d-\d\d'), try_cast(dob AS DATE), NULL) AS born
    FROM stated
)
SELECT message_id, hour(t)::INTEGER AS hour, (isodow(t) - 1)::INTEGER AS day_of_week,
    (isodow(t) >= 6)::INTEGER AS is_weekend, (hour(t) = 23 OR hour(t) <= 5)::INTEGER AS is_night,
    if(born IS NULL, 35, least(120, greatest(0, year(received_at) - year(born)
        - (strftime(received_at, '%m%d') < strftime(born, '%m%d'))::INTEGER)))::INTEGER AS age
FROM parsed
