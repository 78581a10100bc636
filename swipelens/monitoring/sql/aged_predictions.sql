-- The predictions with how long before the latest one they were made.
SELECT *, max(prediction_timestamp) OVER () - prediction_timestamp AS age FROM realtime_predictions
