SELECT row_id, trans_num, amt, lat, long, merch_lat, merch_long, gender, category, state
FROM (${cleaned_rows})
