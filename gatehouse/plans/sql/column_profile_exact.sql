-- Exact per-column profile (lengths in code points) of the snapshot and the change feed.
SELECT 'customer_snapshot' AS table_name, 'id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(id) AS BIGINT) AS null_count, CAST(count(DISTINCT id) AS BIGINT) AS distinct_count,
       CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length
FROM customer_snapshot
UNION ALL
SELECT 'customer_snapshot' AS table_name, 'name' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(name) AS BIGINT) AS null_count, CAST(count(DISTINCT name) AS BIGINT) AS distinct_count,
       CAST(min(length(name)) AS INTEGER) AS min_length, CAST(max(length(name)) AS INTEGER) AS max_length
FROM customer_snapshot
UNION ALL
SELECT 'customer_snapshot' AS table_name, 'surname' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(surname) AS BIGINT) AS null_count, CAST(count(DISTINCT surname) AS BIGINT) AS distinct_count,
       CAST(min(length(surname)) AS INTEGER) AS min_length, CAST(max(length(surname)) AS INTEGER) AS max_length
FROM customer_snapshot
UNION ALL
SELECT 'customer_snapshot' AS table_name, 'tax_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(tax_id) AS BIGINT) AS null_count, CAST(count(DISTINCT tax_id) AS BIGINT) AS distinct_count,
       CAST(min(length(tax_id)) AS INTEGER) AS min_length, CAST(max(length(tax_id)) AS INTEGER) AS max_length
FROM customer_snapshot
UNION ALL
SELECT 'customer_changes' AS table_name, 'change_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(change_id) AS BIGINT) AS null_count, CAST(count(DISTINCT change_id) AS BIGINT) AS distinct_count,
       CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length
FROM customer_changes
UNION ALL
SELECT 'customer_changes' AS table_name, 'batch_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(batch_date) AS BIGINT) AS null_count, CAST(count(DISTINCT batch_date) AS BIGINT) AS distinct_count,
       CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length
FROM customer_changes
UNION ALL
SELECT 'customer_changes' AS table_name, 'received_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(received_at) AS BIGINT) AS null_count, CAST(count(DISTINCT received_at) AS BIGINT) AS distinct_count,
       CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length
FROM customer_changes
UNION ALL
SELECT 'customer_changes' AS table_name, 'source' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(source) AS BIGINT) AS null_count, CAST(count(DISTINCT source) AS BIGINT) AS distinct_count,
       CAST(min(length(source)) AS INTEGER) AS min_length, CAST(max(length(source)) AS INTEGER) AS max_length
FROM customer_changes
UNION ALL
SELECT 'customer_changes' AS table_name, 'tax_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(tax_id) AS BIGINT) AS null_count, CAST(count(DISTINCT tax_id) AS BIGINT) AS distinct_count,
       CAST(min(length(tax_id)) AS INTEGER) AS min_length, CAST(max(length(tax_id)) AS INTEGER) AS max_length
FROM customer_changes
UNION ALL
SELECT 'customer_changes' AS table_name, 'surname' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(surname) AS BIGINT) AS null_count, CAST(count(DISTINCT surname) AS BIGINT) AS distinct_count,
       CAST(min(length(surname)) AS INTEGER) AS min_length, CAST(max(length(surname)) AS INTEGER) AS max_length
FROM customer_changes
UNION ALL
SELECT 'customer_changes' AS table_name, 'name' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(name) AS BIGINT) AS null_count, CAST(count(DISTINCT name) AS BIGINT) AS distinct_count,
       CAST(min(length(name)) AS INTEGER) AS min_length, CAST(max(length(name)) AS INTEGER) AS max_length
FROM customer_changes
UNION ALL
SELECT 'customer_changes' AS table_name, 'id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(id) AS BIGINT) AS null_count, CAST(count(DISTINCT id) AS BIGINT) AS distinct_count,
       CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length
FROM customer_changes
