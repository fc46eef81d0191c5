-- Tax numbers equal once white space and hyphens are removed and ASCII letters upper-cased.
WITH n AS (
  SELECT tax_id, translate(regexp_replace(tax_id, '[\s-]', '', 'g'),
                           'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normalized_tax_id
  FROM customer_snapshot WHERE tax_id IS NOT NULL
)
SELECT normalized_tax_id, CAST(count(DISTINCT tax_id) AS BIGINT) AS raw_values, CAST(count(*) AS BIGINT) AS rows
FROM n GROUP BY normalized_tax_id HAVING count(DISTINCT tax_id) >= 2
