WITH columns_to_screen AS (
  SELECT submission_id, generate_subscripts(result_columns, 1)::INTEGER AS column_no,
         unnest(result_columns) AS column_name
  FROM sql_submissions
)
SELECT DISTINCT * EXCLUDE column_name FROM {{sensitive_columns}} WHERE column_name IS NOT NULL
