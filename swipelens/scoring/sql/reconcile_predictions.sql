SELECT p.transaction_id, p.is_fraud AS predicted_fraud, count(t.row_id) AS match_count,
    count(t.row_id) = 0 AS is_orphan, min(t.row_id) AS row_id,
    first(t.is_fraud ORDER BY t.row_id) AS actual_label
FROM realtime_predictions p LEFT JOIN card_transactions t ON t.trans_num = p.transaction_id
GROUP BY p.id, p.transaction_id, p.is_fraud
