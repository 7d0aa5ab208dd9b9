-- Adds the guard's verdict on sql_text to a relation named statements, which the including statement defines.
WITH prepared AS (
  SELECT *, trim(sql_text, {{white_space}}) AS whole, regexp_replace(whole, ';$', '') AS body,
         regexp_replace(regexp_replace(regexp_replace(
           body, '''(''''|[^''])*''', '''''', 'g'), '"(""|[^"])*"', '""', 'g'), '[\s\v\x85\pZ]+', ' ', 'g') AS bare
  FROM statements
)
SELECT * EXCLUDE (whole, body, bare), CASE
         WHEN coalesce(whole, '') = '' THEN 'empty'
         WHEN contains(body, ';') THEN 'multiple_statements'
         WHEN regexp_matches(body, '--|/\*|\*/') THEN 'comment'
         WHEN regexp_extract(bare, '^[A-Za-z]+') = '' THEN 'undetermined'
         WHEN upper(regexp_extract(bare, '^[A-Za-z]+')) NOT IN ('SELECT', 'WITH') THEN 'not_select'
         WHEN regexp_extract_all(upper(bare), '[\pL\pN_]+') && [
           'INSERT', 'UPDATE', 'DELETE', 'DROP', 'ALTER', 'CREATE', 'TRUNCATE', 'REPLACE', 'RENAME', 'GRANT', 'REVOKE',
           'CALL', 'EXECUTE', 'EXEC', 'LOAD', 'OUTFILE', 'DUMPFILE', 'SET', 'USE', 'LOCK', 'UNLOCK'
         ] THEN 'prohibited_keyword'
         WHEN regexp_matches(bare, '(?i)[^\pL\pN_](mysql|sys|information_schema|performance_schema) ?\.')
           THEN 'system_schema'
         WHEN regexp_matches(bare, '(?i)(^|[^\pL\pN_])select (distinct )?\*') THEN 'select_star'
         WHEN regexp_matches(bare, '(^|[^\pL\pN_])[A-Za-z_]\w* ?\. ?\*') THEN 'alias_star'
         WHEN regexp_extract_all(lower(bare), '\w+') && ({{sensitive_name_parts}} || {{sensitive_whole_names}})
           THEN 'sensitive_column'
         WHEN NOT list_has_all({{approved_tables}},
                               regexp_extract_all(lower(bare), '[^\pL\pN_](?:from|join) `?([a-z_]\w*)', 1))
           THEN 'unapproved_table'
         ELSE 'passed' END AS verdict
FROM prepared
