WITH parsed AS (
  SELECT DISTINCT submission_id, trim(rtrim(trim(sql_text, {{white_space}}), ';'), {{white_space}}) AS body,
         regexp_extract(body, '(?i)(?:^|[^\pL\pN_])(limit[\s\v\x85\pZ]+\d+)$', 1) AS ending,
         CASE WHEN ending = '' THEN 'appended'
              WHEN try_cast(regexp_extract(ending, '\d+') AS INTEGER) <= 200 THEN 'kept' ELSE 'clamped' END AS action
  FROM sql_submissions
  WHERE sql_text IS NOT NULL
)
SELECT submission_id, action,
       CASE action WHEN 'kept' THEN body WHEN 'clamped' THEN left(body, len(body) - len(ending)) || 'LIMIT 200'
                   ELSE body || chr(10) || 'LIMIT 200' END || ';' AS limited_sql
FROM parsed
