-- Per day staged alone, every failing value (brute force).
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
nulls AS (SELECT batch_date, count(*) - count(id) AS n FROM staged GROUP BY batch_date)
SELECT batch_date, 1 AS check_index, 'expect_column_values_to_not_be_null' AS check_type, 'id' AS column_name,
       CAST(NULL AS VARCHAR) AS bad_value, CAST(n AS BIGINT) AS occurrences
FROM nulls WHERE n > 0
UNION ALL
SELECT batch_date, 2, 'expect_column_values_to_be_unique', 'tax_id', tax_id, CAST(k AS BIGINT) FROM repeats
