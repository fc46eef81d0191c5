-- Every change row reduced to the customer columns.
SELECT id, name, surname, tax_id FROM customer_changes
