-- The earliest day that repeats a stored id (else the earliest day), latest received row per id, upserted into the snapshot.
WITH amb AS (
  SELECT c.batch_date FROM customer_changes c
  WHERE c.id IN (SELECT id FROM customer_snapshot)
  GROUP BY c.batch_date, c.id HAVING count(*) > 1
),
pick AS (SELECT coalesce((SELECT min(batch_date) FROM amb), (SELECT min(batch_date) FROM customer_changes)) AS day),
rows_of_day AS (SELECT * FROM customer_changes WHERE batch_date = (SELECT day FROM pick)),
b AS (
  SELECT id, name, surname, tax_id FROM rows_of_day WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC NULLS LAST, change_id DESC) = 1
  UNION ALL
  SELECT id, name, surname, tax_id FROM rows_of_day WHERE id IS NULL
)
SELECT t.id,
       CASE WHEN b.id IS NOT NULL THEN b.name ELSE t.name END AS name,
       CASE WHEN b.id IS NOT NULL THEN b.surname ELSE t.surname END AS surname,
       CASE WHEN b.id IS NOT NULL THEN b.tax_id ELSE t.tax_id END AS tax_id
FROM customer_snapshot t LEFT JOIN b ON t.id = b.id
UNION ALL
SELECT b.id, b.name, b.surname, b.tax_id FROM b
WHERE b.id IS NULL OR NOT EXISTS (SELECT 1 FROM customer_snapshot t WHERE t.id = b.id)
