-- Every cell of the text export: as stored, tidied, and read as a flag, a number and a date.
SELECT line_no, column_name, raw, nullif(trim(raw, {{white_space}}), '') AS tidy,
       CASE WHEN lower(tidy) IN ('true', 'yes', 'y', '1') THEN true
            WHEN lower(tidy) IN ('false', 'no', 'n', '0') THEN false END AS flag,
       CASE WHEN regexp_full_match(tidy, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(tidy AS DOUBLE)) THEN try_cast(tidy AS DOUBLE) END AS number,
       CASE WHEN regexp_full_match(tidy, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                 AND tidy NOT LIKE '0000%' THEN try_cast(tidy[:10] AS DATE) END AS day,
       data_type
FROM subscribers_csv UNPIVOT INCLUDE NULLS (raw FOR column_name IN (* EXCLUDE line_no))
     JOIN {{stored_columns}} USING (column_name)
WHERE table_name = 'subscribers'
