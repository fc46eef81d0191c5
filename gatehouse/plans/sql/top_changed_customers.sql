-- The 100 ids changed on the most distinct days.
WITH g AS (
  SELECT id, count(DISTINCT batch_date) AS change_days, count(*) AS change_rows
  FROM customer_changes WHERE id IS NOT NULL GROUP BY id
)
SELECT CAST(row_number() OVER (ORDER BY change_days DESC, change_rows DESC, id) AS INTEGER) AS rank,
       id, CAST(change_days AS BIGINT) AS change_days, CAST(change_rows AS BIGINT) AS change_rows
FROM g ORDER BY change_days DESC, change_rows DESC, id LIMIT 100
