WITH columns_to_screen AS {{stored_columns}}
SELECT table_name, column_name, column_no, data_type, sensitive AS blocked, row_count
FROM {{sensitive_columns}} JOIN {{table_key_checks}} USING (table_name)
