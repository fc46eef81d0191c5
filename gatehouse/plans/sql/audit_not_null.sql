-- Null rows of every column of the snapshot and the change feed.
WITH s AS (SELECT count(*) AS rc, count(id) AS id, count(name) AS name, count(surname) AS surname,
                  count(tax_id) AS tax_id FROM customer_snapshot),
c AS (SELECT count(*) AS rc, count(change_id) AS change_id, count(batch_date) AS batch_date,
             count(received_at) AS received_at, count(source) AS source, count(tax_id) AS tax_id,
             count(surname) AS surname, count(name) AS name, count(id) AS id FROM customer_changes),
r AS (
  SELECT 'customer_snapshot' AS table_name, 'id' AS column_name, rc, rc - id AS nulls FROM s
  UNION ALL SELECT 'customer_snapshot', 'name', rc, rc - name FROM s
  UNION ALL SELECT 'customer_snapshot', 'surname', rc, rc - surname FROM s
  UNION ALL SELECT 'customer_snapshot', 'tax_id', rc, rc - tax_id FROM s
  UNION ALL SELECT 'customer_changes', 'change_id', rc, rc - change_id FROM c
  UNION ALL SELECT 'customer_changes', 'batch_date', rc, rc - batch_date FROM c
  UNION ALL SELECT 'customer_changes', 'received_at', rc, rc - received_at FROM c
  UNION ALL SELECT 'customer_changes', 'source', rc, rc - source FROM c
  UNION ALL SELECT 'customer_changes', 'tax_id', rc, rc - tax_id FROM c
  UNION ALL SELECT 'customer_changes', 'surname', rc, rc - surname FROM c
  UNION ALL SELECT 'customer_changes', 'name', rc, rc - name FROM c
  UNION ALL SELECT 'customer_changes', 'id', rc, rc - id FROM c
)
SELECT table_name, column_name, CAST(rc AS BIGINT) AS row_count, CAST(nulls AS BIGINT) AS unexpected_count,
       nulls = 0 AS success
FROM r
