-- Change rows that arrived after their day's scheduled run was requested.
WITH s AS (
  SELECT batch_date, min(requested_at) AS scheduled_at FROM run_requests
  WHERE trigger = 'scheduled' AND attempt = 1 AND batch_date IS NOT NULL GROUP BY batch_date
)
SELECT c.change_id, c.batch_date, c.received_at, s.scheduled_at,
       CAST(floor(epoch(c.received_at - s.scheduled_at) / 60) AS BIGINT) AS delay_minutes
FROM customer_changes c JOIN s USING (batch_date)
WHERE c.received_at > s.scheduled_at
