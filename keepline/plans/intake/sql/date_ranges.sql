SELECT column_name, count(tidy) AS filled_count, count(day) AS valid_count, min(day) AS first_date,
       max(day) AS last_date, filled_count > 0 AND valid_count >= 0.95 * filled_count AS convertible
FROM {{export_cells}}
WHERE ends_with(column_name, '_date')
GROUP BY column_name
