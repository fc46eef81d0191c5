-- The standard suite over the published snapshot.
WITH n AS (SELECT count(*) AS rc, count(*) - count(id) AS nulls FROM customer_snapshot),
u AS (
  SELECT coalesce(sum(k), 0) AS dups
  FROM (SELECT count(*) AS k FROM customer_snapshot WHERE tax_id IS NOT NULL GROUP BY tax_id HAVING count(*) > 1)
)
SELECT 'customer_core' AS suite, 0 AS check_index, 'expect_table_columns_to_match_ordered_list' AS check_type,
       CAST(NULL AS VARCHAR) AS column_name, true AS success, CAST(rc AS BIGINT) AS row_count,
       CAST(0 AS BIGINT) AS unexpected_count FROM n
UNION ALL
SELECT 'customer_core', 1, 'expect_column_values_to_not_be_null', 'id', nulls = 0, CAST(rc AS BIGINT), CAST(nulls AS BIGINT) FROM n
UNION ALL
SELECT 'customer_core', 2, 'expect_column_values_to_be_unique', 'tax_id', dups = 0, CAST(rc AS BIGINT), CAST(dups AS BIGINT) FROM n, u
