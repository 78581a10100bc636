-- The transactions with their distance in kilometres, birth date and stated age.
SELECT *, trans_date_trans_time AS paid_at,
    if(lat + long + merch_lat + merch_long IS NULL, NULL, 2 * 6371 * asin(sqrt(least(1, greatest(0,
        sin(radians(merch_lat - lat) / 2) ** 2
        + cos(radians(lat)) * cos(radians(merch_lat)) * sin(radians(merch_long - long) / 2) ** 2
    ))))) AS distance,
    if(regexp_full_match(dob, '\d{4}-\d\d-\d\d') AND dob >= '0001', try_cast(dob AS DATE), NULL)
        AS born,
    (DATE '2025-01-01' - born) / 365.25::DOUBLE AS stated_age
FROM card_transactions
