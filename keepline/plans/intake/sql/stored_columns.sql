-- The columns of all tables, with Spark's names for their types.
SELECT table_name, column_name, ordinal_position::INTEGER AS column_no,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
