SELECT lat, long, count(*) AS fraud_count, max(prediction_timestamp) AS last_seen,
    first(merchant_name ORDER BY prediction_timestamp DESC NULLS LAST, id DESC) AS last_merchant
FROM (${flagged_places}) WHERE lat IS NOT NULL AND long IS NOT NULL GROUP BY lat, long
