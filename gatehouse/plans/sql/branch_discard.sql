-- Main is exactly the published snapshot.
SELECT id, name, surname, tax_id FROM customer_snapshot
