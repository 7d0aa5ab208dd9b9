-- Every numeric cell of the subscribers, with its row's churn flag.
SELECT column_name, try_cast(cell AS DOUBLE) AS number, churned
FROM (SELECT COLUMNS(*)::VARCHAR, churn_flag_30d AS churned FROM subscribers)
       UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE churned))
     JOIN {{stored_columns}} USING (column_name)
WHERE table_name = 'subscribers' AND data_type IN ('int', 'double')
