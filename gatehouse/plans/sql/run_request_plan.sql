-- One planned run per requested day.
SELECT batch_date, 'customer_update_' || strftime(batch_date, '%Y%m%d') AS branch,
       CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE attempt > 1) AS BIGINT) AS restarts,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM run_requests WHERE batch_date IS NOT NULL GROUP BY batch_date
