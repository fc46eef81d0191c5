-- Per day: volume, delivery records, null and repeated ids, late rows, sources.
WITH k AS (SELECT batch_date, id, count(*) AS n FROM customer_changes GROUP BY ALL),
ids AS (
  SELECT batch_date, coalesce(sum(n) FILTER (WHERE id IS NULL), 0) AS null_ids, count(id) AS distinct_ids,
         coalesce(sum(n) FILTER (WHERE id IS NOT NULL AND n > 1), 0) AS repeated_id_rows
  FROM k GROUP BY batch_date
),
d AS (
  SELECT batch_date, count(*) AS rows, count(DISTINCT change_id) AS delivery_records,
         count(*) FILTER (WHERE received_at >= CAST(batch_date AS TIMESTAMP) + INTERVAL 2 DAY) AS late_rows,
         count(DISTINCT source) AS sources
  FROM customer_changes GROUP BY batch_date
)
SELECT batch_date, CAST(rows AS BIGINT) AS rows, CAST(delivery_records AS BIGINT) AS delivery_records,
       CAST(null_ids AS BIGINT) AS null_ids, CAST(distinct_ids AS BIGINT) AS distinct_ids,
       CAST(repeated_id_rows AS BIGINT) AS repeated_id_rows, CAST(late_rows AS BIGINT) AS late_rows,
       CAST(sources AS BIGINT) AS sources
FROM d JOIN ids USING (batch_date)
