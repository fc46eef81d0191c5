-- Positions, up to the longer list, where a table's column names differ from id, name, surname, tax_id.
WITH expected(pos, name) AS (VALUES (1, 'id'), (2, 'name'), (3, 'surname'), (4, 'tax_id')),
tabs(table_name) AS (VALUES ('customer_snapshot'), ('customer_changes'), ('legacy_customer_feed')),
actual AS (
  SELECT table_name, ordinal_position AS pos, column_name AS name FROM information_schema.columns
  WHERE table_name IN (SELECT table_name FROM tabs)
),
positions AS (
  SELECT t.table_name, e.pos FROM tabs t, expected e
  UNION
  SELECT table_name, pos FROM actual
),
cmp AS (
  SELECT p.table_name, e.name AS want, a.name AS got
  FROM positions p
  LEFT JOIN expected e ON e.pos = p.pos
  LEFT JOIN actual a ON a.table_name = p.table_name AND a.pos = p.pos
)
SELECT table_name,
       count(*) FILTER (WHERE want IS DISTINCT FROM got) = 0 AS success,
       CAST(count(*) FILTER (WHERE want IS DISTINCT FROM got) AS BIGINT) AS unexpected_count
FROM cmp GROUP BY table_name
