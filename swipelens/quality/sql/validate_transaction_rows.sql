SELECT row_id, len(errors) = 0 AS is_valid, errors
FROM (
    SELECT row_id, list_filter([
        if(amt IS NULL, 'missing_amt', NULL),
        if(category IS NULL, 'missing_category', NULL),
        if(state IS NULL, 'missing_state', NULL),
        if(lat IS NULL, 'missing_lat', NULL),
        if(long IS NULL, 'missing_long', NULL),
        if(merch_lat IS NULL, 'missing_merch_lat', NULL),
        if(merch_long IS NULL, 'missing_merch_long', NULL),
        if(amt <= 0, 'amt_not_positive', NULL),
        if(lat NOT BETWEEN -90 AND 90, 'lat_out_of_range', NULL),
        if(long NOT BETWEEN -180 AND 180, 'long_out_of_range', NULL),
        if(merch_lat NOT BETWEEN -90 AND 90, 'merch_lat_out_of_range', NULL),
        if(merch_long NOT BETWEEN -180 AND 180, 'merch_long_out_of_range', NULL)
    ], lambda e: e IS NOT NULL) AS errors
    FROM card_transactions
)
