-- Per day, ids on several batch rows that also name at least one snapshot row.
WITH k AS (SELECT batch_date, id, count(*) AS batch_rows FROM customer_changes WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
t AS (SELECT id, count(*) AS target_rows FROM customer_snapshot GROUP BY id)
SELECT k.batch_date, k.id, CAST(k.batch_rows AS BIGINT) AS batch_rows, CAST(t.target_rows AS BIGINT) AS target_rows
FROM k JOIN t USING (id)
