-- First 20 snapshot rows by id, name, surname, tax_id (nulls first), long strings cut.
WITH top AS (
  SELECT * FROM customer_snapshot
  ORDER BY id ASC NULLS FIRST, name ASC NULLS FIRST, surname ASC NULLS FIRST, tax_id ASC NULLS FIRST LIMIT 20
)
SELECT CAST(row_number() OVER (ORDER BY id ASC NULLS FIRST, name ASC NULLS FIRST, surname ASC NULLS FIRST,
                                        tax_id ASC NULLS FIRST) AS INTEGER) AS row_no,
       id,
       CASE WHEN length(name) > 20 THEN substr(name, 1, 17) || '...' ELSE name END AS name,
       CASE WHEN length(surname) > 20 THEN substr(surname, 1, 17) || '...' ELSE surname END AS surname,
       CASE WHEN length(tax_id) > 20 THEN substr(tax_id, 1, 17) || '...' ELSE tax_id END AS tax_id
FROM top
