-- Rows whose non-null id or tax_id repeats, in the snapshot and the change feed.
WITH r AS (
  SELECT 'customer_snapshot' AS table_name, 'id' AS column_name,
         (SELECT count(*) FROM customer_snapshot) AS rc,
         (SELECT coalesce(sum(k), 0) FROM (SELECT count(*) k FROM customer_snapshot WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS dups
  UNION ALL
  SELECT 'customer_snapshot', 'tax_id', (SELECT count(*) FROM customer_snapshot),
         (SELECT coalesce(sum(k), 0) FROM (SELECT count(*) k FROM customer_snapshot WHERE tax_id IS NOT NULL GROUP BY tax_id HAVING count(*) > 1))
  UNION ALL
  SELECT 'customer_changes', 'id', (SELECT count(*) FROM customer_changes),
         (SELECT coalesce(sum(k), 0) FROM (SELECT count(*) k FROM customer_changes WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL
  SELECT 'customer_changes', 'tax_id', (SELECT count(*) FROM customer_changes),
         (SELECT coalesce(sum(k), 0) FROM (SELECT count(*) k FROM customer_changes WHERE tax_id IS NOT NULL GROUP BY tax_id HAVING count(*) > 1))
)
SELECT table_name, column_name, CAST(rc AS BIGINT) AS row_count, CAST(dups AS BIGINT) AS unexpected_count,
       dups = 0 AS success
FROM r
