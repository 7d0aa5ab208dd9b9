SELECT column_name, raw AS raw_value, count(*) AS line_count,
       coalesce(raw NOT IN ('True', 'False', 'TRUE', 'FALSE', 'Yes', 'No', 'YES', 'NO', 'Y', 'N', '1', '0'), false)
         AS unexpected,
       flag::INTEGER AS strict_value, flag IS NULL AND tidy IS NOT NULL AS strict_error,
       if(lower(tidy) IN ('true', 'yes', '1'), 1, 0) AS lenient_value,
       coalesce(flag::INTEGER, CASE number WHEN 0 THEN 0 WHEN 1 THEN 1 END) AS nullable_value
FROM {{export_cells}}
WHERE data_type = 'boolean'
GROUP BY column_name, raw, tidy, flag, number
