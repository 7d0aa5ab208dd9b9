SELECT table_name, column_name, data_type, count(*) AS row_count, count(*) - count(cell) AS missing_count,
       (20000 * missing_count + row_count) // (2 * row_count) / 100 AS missing_pct,
       count(DISTINCT cell) AS unique_non_null
FROM {{business_cells}} JOIN {{stored_columns}} USING (table_name, column_name)
GROUP BY table_name, column_name, data_type
