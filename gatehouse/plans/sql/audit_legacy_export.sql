-- The registered legacy-export suite (version 1: the export's seven columns in order, id not null)
-- evaluated on the legacy feed.
WITH n AS (SELECT count(*) AS rc, count(*) - count(id) AS nulls FROM legacy_customer_feed),
expected(pos, name) AS (VALUES (1, 'export_file'), (2, 'line_no'), (3, 'id'), (4, 'name'), (5, 'surname'),
                               (6, 'tax_id'), (7, 'exported_at')),
actual AS (
  SELECT ordinal_position AS pos, column_name AS name FROM information_schema.columns
  WHERE table_name = 'legacy_customer_feed'
),
positions AS (SELECT pos FROM expected UNION SELECT pos FROM actual),
layout AS (
  SELECT count(*) FILTER (WHERE e.name IS DISTINCT FROM a.name) AS bad
  FROM positions p LEFT JOIN expected e USING (pos) LEFT JOIN actual a USING (pos)
)
SELECT 'legacy_export' AS suite, 1 AS version, 0 AS check_index,
       'expect_table_columns_to_match_ordered_list' AS check_type, CAST(NULL AS VARCHAR) AS column_name,
       bad = 0 AS success, CAST(rc AS BIGINT) AS row_count, CAST(bad AS BIGINT) AS unexpected_count
FROM n, layout
UNION ALL
SELECT 'legacy_export', 1, 1, 'expect_column_values_to_not_be_null', 'id', nulls = 0, CAST(rc AS BIGINT),
       CAST(nulls AS BIGINT)
FROM n
