-- Per day: rows against the 14 calendar days before it that have rows.
WITH d AS (SELECT batch_date, count(*) AS rows FROM customer_changes GROUP BY batch_date),
w AS (
  SELECT batch_date, rows,
         avg(rows) OVER prior AS prior_mean, stddev_samp(rows) OVER prior AS prior_stddev,
         count(*) OVER prior AS prior_days
  FROM d
  WINDOW prior AS (ORDER BY batch_date RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
),
z AS (
  SELECT *, CASE WHEN prior_days >= 2 AND prior_stddev > 0 THEN (rows - prior_mean) / prior_stddev END AS z FROM w
)
SELECT batch_date, CAST(rows AS BIGINT) AS rows, prior_mean, prior_stddev, z, coalesce(abs(z) > 3, false) AS anomaly
FROM z
