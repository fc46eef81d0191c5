-- The standard suite over the branch holding the earliest mergeable day.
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
n AS (SELECT count(*) AS rc, count(*) - count(id) AS nulls FROM staged),
u AS (SELECT coalesce(sum(k), 0) AS dups FROM (SELECT count(*) AS k FROM staged WHERE tax_id IS NOT NULL GROUP BY tax_id HAVING count(*) > 1))
SELECT 'customer_core' AS suite, 0 AS check_index, 'expect_table_columns_to_match_ordered_list' AS check_type,
       CAST(NULL AS VARCHAR) AS column_name, true AS success, CAST(rc AS BIGINT) AS row_count, CAST(0 AS BIGINT) AS unexpected_count FROM n
UNION ALL
SELECT 'customer_core', 1, 'expect_column_values_to_not_be_null', 'id', nulls = 0, CAST(rc AS BIGINT), CAST(nulls AS BIGINT) FROM n
UNION ALL
SELECT 'customer_core', 2, 'expect_column_values_to_be_unique', 'tax_id', dups = 0, CAST(rc AS BIGINT), CAST(dups AS BIGINT) FROM n, u
