-- One row per delivery record; copies of a record are identical.
SELECT change_id, batch_date, received_at, source, tax_id, surname, name, id
FROM customer_changes QUALIFY row_number() OVER (PARTITION BY change_id) = 1
