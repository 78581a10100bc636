SELECT prediction_timestamp::DATE AS prediction_date,
    count(*) FILTER (age > INTERVAL 168 HOUR) AS deleted_count,
    count(*) - deleted_count AS kept_count,
    min(prediction_timestamp) FILTER (age <= INTERVAL 168 HOUR) AS oldest_kept
FROM (${aged_predictions}) GROUP BY 1
