-- Legacy lines with the id parsed strictly ('+'? ASCII digits, spaces/tabs trimmed, 64-bit).
WITH p AS (
  SELECT *, regexp_replace(id, '^[ \t]+|[ \t]+$', '', 'g') AS trimmed FROM legacy_customer_feed
),
v AS (
  SELECT *, CASE WHEN regexp_full_match(trimmed, '\+?[0-9]+') THEN TRY_CAST(ltrim(trimmed, '+') AS BIGINT) END AS parsed
  FROM p
)
SELECT export_file, line_no, parsed AS id, name, surname, tax_id, parsed IS NOT NULL AS accepted,
       CASE WHEN parsed IS NOT NULL THEN NULL WHEN id IS NULL THEN 'null_id' ELSE 'bad_id' END AS reason
FROM v
