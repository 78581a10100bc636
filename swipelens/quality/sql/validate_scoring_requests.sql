SELECT message_id, readable,
    if(readable, list_sort(list_filter(
        ['cc_num', 'merchant', 'category', 'first', 'last', 'gender', 'street', 'city', 'state',
            'zip', 'job', 'dob', 'merch_zipcode'],
        lambda f: json_extract_string(sent, '$.' || f) IS NULL
    ) || list_filter([
        if(amt > 0, NULL, 'amt'), if(city_pop = floor(city_pop), NULL, 'city_pop'),
        if(lat IS NULL, 'lat', NULL), if(long IS NULL, 'long', NULL),
        if(merch_lat IS NULL, 'merch_lat', NULL), if(merch_long IS NULL, 'merch_long', NULL)
    ], lambda f: f IS NOT NULL)), NULL) AS bad_fields,
    readable AND len(bad_fields) = 0 AS accepted
FROM (${decoded_requests})
