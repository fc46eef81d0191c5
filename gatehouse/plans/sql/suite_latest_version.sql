-- Per suite name, the highest valid version and its number of expectations.
WITH r AS (SELECT DISTINCT suite_name, version, spec FROM check_suites),
e AS (
  SELECT *, json_valid(spec) AND json_type(spec) = 'OBJECT' AS is_obj FROM r
),
items AS (
  SELECT e.suite_name, e.version, e.spec,
         json_extract_string(x.value, '$.expectation_type') AS t,
         json_extract(x.value, '$.kwargs.column') AS col,
         json_extract(x.value, '$.kwargs.column_list') AS cols
  FROM e, json_each(e.spec, '$.expectations') x
  WHERE e.is_obj
),
ok AS (
  SELECT suite_name, version, spec, count(*) AS n
  FROM items
  GROUP BY ALL
  HAVING bool_and(t IN ('expect_table_columns_to_match_ordered_list',
                        'expect_column_values_to_not_be_null',
                        'expect_column_values_to_be_unique'))
     AND bool_and(CASE WHEN t = 'expect_table_columns_to_match_ordered_list'
                       THEN cols IS NOT NULL AND json_type(cols) <> 'NULL'
                       ELSE col IS NOT NULL AND json_type(col) <> 'NULL' END)
),
named AS (
  SELECT ok.* FROM ok WHERE json_extract_string(spec, '$.expectation_suite_name') = suite_name
)
SELECT suite_name, CAST(max(version) AS INTEGER) AS version,
       CAST(arg_max(n, version) AS INTEGER) AS checks
FROM named GROUP BY suite_name
