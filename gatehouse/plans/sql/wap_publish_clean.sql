-- Main after write-audit-publish of the earliest day that passes alone (the snapshot if none does).
WITH days AS (SELECT DISTINCT batch_date FROM customer_changes),
amb AS (
  SELECT c.batch_date FROM customer_changes c
  WHERE c.id IN (SELECT id FROM customer_snapshot)
  GROUP BY c.batch_date, c.id HAVING count(*) > 1
),
ok AS (SELECT batch_date FROM days WHERE batch_date NOT IN (SELECT batch_date FROM amb)),
staged_all AS (
  SELECT d.batch_date, t.id, CASE WHEN b.id IS NOT NULL THEN b.tax_id ELSE t.tax_id END AS tax_id
  FROM ok d CROSS JOIN customer_snapshot t
  LEFT JOIN customer_changes b ON b.batch_date = d.batch_date AND b.id = t.id
  UNION ALL
  SELECT b.batch_date, b.id, b.tax_id FROM customer_changes b
  WHERE b.batch_date IN (SELECT batch_date FROM ok)
    AND (b.id IS NULL OR NOT EXISTS (SELECT 1 FROM customer_snapshot t WHERE t.id = b.id))
),
repeats AS (
  SELECT batch_date, tax_id, count(*) AS k FROM staged_all WHERE tax_id IS NOT NULL
  GROUP BY batch_date, tax_id HAVING count(*) > 1
),
null_ids AS (SELECT batch_date, count(*) - count(id) AS n FROM staged_all GROUP BY batch_date),
verdict AS (
  SELECT o.batch_date,
         coalesce(n.n, 0) AS nulls,
         coalesce((SELECT sum(k) FROM repeats r WHERE r.batch_date = o.batch_date), 0) AS dups
  FROM ok o LEFT JOIN null_ids n USING (batch_date)
),
passing AS (
  SELECT coalesce((SELECT min(batch_date) FROM verdict WHERE nulls = 0 AND dups = 0),
                  (SELECT min(batch_date) FROM days)) AS day
),
b AS (
  SELECT id, name, surname, tax_id FROM customer_changes WHERE batch_date = (SELECT day FROM passing)
),
staged AS (
  SELECT t.id,
         CASE WHEN b.id IS NOT NULL THEN b.name ELSE t.name END AS name,
         CASE WHEN b.id IS NOT NULL THEN b.surname ELSE t.surname END AS surname,
         CASE WHEN b.id IS NOT NULL THEN b.tax_id ELSE t.tax_id END AS tax_id
  FROM customer_snapshot t LEFT JOIN b ON t.id = b.id
  UNION ALL
  SELECT b.id, b.name, b.surname, b.tax_id FROM b
  WHERE b.id IS NULL OR NOT EXISTS (SELECT 1 FROM customer_snapshot t WHERE t.id = b.id)
),
gate AS (
  SELECT coalesce((SELECT nulls = 0 AND dups = 0 FROM verdict WHERE batch_date = (SELECT day FROM passing)), false) AS pass
)
SELECT id, name, surname, tax_id FROM staged WHERE (SELECT pass FROM gate)
UNION ALL
SELECT id, name, surname, tax_id FROM customer_snapshot WHERE NOT (SELECT pass FROM gate)
