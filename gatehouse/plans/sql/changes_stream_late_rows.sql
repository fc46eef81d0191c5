-- Change rows whose arrival is unknown or on or after their batch day plus two days.
SELECT change_id, batch_date, received_at, source, id FROM customer_changes
WHERE received_at IS NULL OR received_at >= CAST(batch_date AS TIMESTAMP) + INTERVAL 2 DAY
