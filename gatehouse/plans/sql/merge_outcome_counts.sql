-- Per day alone: matched, changed and inserted rows of its upsert into the snapshot.
WITH days AS (SELECT batch_date, count(*) AS batch_rows FROM customer_changes GROUP BY batch_date),
amb AS (
  SELECT DISTINCT c.batch_date FROM customer_changes c
  WHERE c.id IN (SELECT id FROM customer_snapshot)
  GROUP BY c.batch_date, c.id HAVING count(*) > 1
),
m AS (
  SELECT b.batch_date, count(*) AS matched,
         count(*) FILTER (WHERE t.name IS DISTINCT FROM b.name OR t.surname IS DISTINCT FROM b.surname
                          OR t.tax_id IS DISTINCT FROM b.tax_id) AS changed
  FROM customer_changes b JOIN customer_snapshot t ON t.id = b.id GROUP BY b.batch_date
),
i AS (
  SELECT batch_date, count(*) AS inserted FROM customer_changes b
  WHERE b.id IS NULL OR NOT EXISTS (SELECT 1 FROM customer_snapshot t WHERE t.id = b.id) GROUP BY batch_date
),
n AS (SELECT count(*) AS rc FROM customer_snapshot)
SELECT d.batch_date, CAST(d.batch_rows AS BIGINT) AS batch_rows, a.batch_date IS NOT NULL AS ambiguous,
       CAST(CASE WHEN a.batch_date IS NULL THEN coalesce(m.matched, 0) END AS BIGINT) AS matched_rows,
       CAST(CASE WHEN a.batch_date IS NULL THEN coalesce(m.changed, 0) END AS BIGINT) AS changed_rows,
       CAST(CASE WHEN a.batch_date IS NULL THEN coalesce(i.inserted, 0) END AS BIGINT) AS inserted_rows,
       CAST(CASE WHEN a.batch_date IS NULL THEN coalesce(i.inserted, 0) + n.rc END AS BIGINT) AS result_rows
FROM days d LEFT JOIN amb a USING (batch_date) LEFT JOIN m USING (batch_date) LEFT JOIN i USING (batch_date), n
