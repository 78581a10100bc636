-- The predictions with the verdict that stands, null without one.
SELECT p.*, v.actual_fraud
FROM realtime_predictions p LEFT JOIN (
    SELECT transaction_id,
        first(actual_fraud ORDER BY reported_at DESC, feedback_id DESC) AS actual_fraud
    FROM prediction_feedback WHERE actual_fraud IS NOT NULL GROUP BY transaction_id
) v USING (transaction_id)
