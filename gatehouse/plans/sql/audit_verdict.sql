-- Per day, the suite's verdict on the snapshot staged with that day alone (brute force).
WITH days AS (SELECT DISTINCT batch_date FROM customer_changes),
amb AS (
  SELECT c.batch_date FROM customer_changes c
  WHERE c.id IN (SELECT id FROM customer_snapshot)
  GROUP BY c.batch_date, c.id HAVING count(*) > 1
),
ok AS (SELECT batch_date FROM days WHERE batch_date NOT IN (SELECT batch_date FROM amb)),
staged AS (
  SELECT d.batch_date, t.id, CASE WHEN b.id IS NOT NULL THEN b.tax_id ELSE t.tax_id END AS tax_id
  FROM ok d CROSS JOIN customer_snapshot t
  LEFT JOIN customer_changes b ON b.batch_date = d.batch_date AND b.id = t.id
  UNION ALL
  SELECT b.batch_date, b.id, b.tax_id FROM customer_changes b
  WHERE b.batch_date IN (SELECT batch_date FROM ok)
    AND (b.id IS NULL OR NOT EXISTS (SELECT 1 FROM customer_snapshot t WHERE t.id = b.id))
),
repeats AS (
  SELECT batch_date, tax_id, count(*) AS k FROM staged WHERE tax_id IS NOT NULL
  GROUP BY batch_date, tax_id HAVING count(*) > 1
),
per_day AS (
  SELECT o.batch_date,
         (SELECT count(*) - count(id) FROM staged s WHERE s.batch_date = o.batch_date) AS nulls,
         (SELECT coalesce(sum(k), 0) FROM repeats r WHERE r.batch_date = o.batch_date) AS dups
  FROM ok o
)
SELECT d.batch_date,
       d.batch_date IN (SELECT batch_date FROM amb) AS merge_failed,
       CAST(CASE WHEN p.batch_date IS NULL THEN 0 ELSE 3 END AS BIGINT) AS evaluated,
       CAST(CASE WHEN p.batch_date IS NULL THEN NULL ELSE (p.nulls > 0)::INT + (p.dups > 0)::INT END AS BIGINT) AS failed,
       coalesce(p.nulls = 0 AND p.dups = 0, false) AS success
FROM days d LEFT JOIN per_day p USING (batch_date)
