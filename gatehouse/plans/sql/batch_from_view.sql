-- The snapshot upserted with the earliest batch day whose merge is not ambiguous.
WITH amb AS (
  SELECT c.batch_date FROM customer_changes c
  WHERE c.id IN (SELECT id FROM customer_snapshot)
  GROUP BY c.batch_date, c.id HAVING count(*) > 1
),
mergeable AS (
  SELECT DISTINCT batch_date FROM customer_changes
  WHERE batch_date NOT IN (SELECT batch_date FROM amb)
),
pick AS (SELECT min(batch_date) AS day FROM mergeable),
b AS (
  SELECT id, name, surname, tax_id FROM customer_changes
  WHERE batch_date = (SELECT day FROM pick)
)
SELECT t.id,
       CASE WHEN b.id IS NOT NULL THEN b.name ELSE t.name END AS name,
       CASE WHEN b.id IS NOT NULL THEN b.surname ELSE t.surname END AS surname,
       CASE WHEN b.id IS NOT NULL THEN b.tax_id ELSE t.tax_id END AS tax_id
FROM customer_snapshot t LEFT JOIN b ON t.id = b.id
UNION ALL
SELECT b.id, b.name, b.surname, b.tax_id FROM b
WHERE b.id IS NULL OR NOT EXISTS (SELECT 1 FROM customer_snapshot t WHERE t.id = b.id)
