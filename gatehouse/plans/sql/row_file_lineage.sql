-- Every snapshot row tagged with the file it is stored in.
SELECT id, name, surname, tax_id, 'customer_snapshot.parquet' AS filename FROM customer_snapshot
