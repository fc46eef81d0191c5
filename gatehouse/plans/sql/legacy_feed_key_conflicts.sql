-- Accepted legacy ids carrying different (name, surname, tax_id) triples on different lines.
WITH p AS (
  SELECT *, regexp_replace(id, '^[ \t]+|[ \t]+$', '', 'g') AS trimmed FROM legacy_customer_feed
),
a AS (
  SELECT CASE WHEN regexp_full_match(trimmed, '\+?[0-9]+') THEN TRY_CAST(ltrim(trimmed, '+') AS BIGINT) END AS pid,
         name, surname, tax_id FROM p
),
g AS (
  SELECT pid AS id, count(*) AS lines, count(DISTINCT (name, surname, tax_id)) AS variants
  FROM a WHERE pid IS NOT NULL GROUP BY pid HAVING count(DISTINCT (name, surname, tax_id)) >= 2
)
SELECT g.id, CAST(lines AS BIGINT) AS lines, CAST(variants AS BIGINT) AS variants,
       EXISTS (SELECT 1 FROM customer_snapshot s WHERE s.id = g.id) AS stored
FROM g
