WITH lines AS (
  SELECT line_no,
         max(tidy) FILTER (column_name = 'subscriber_id') AS subscriber_id,
         max(day) FILTER (column_name = 'join_date') AS join_date,
         max(number) FILTER (column_name = 'arpu_last_month_inr') AS arpu_last_month_inr,
         max(flag) FILTER (column_name = 'churn_flag_30d') AS churn_flag_30d,
         CASE WHEN subscriber_id IS NULL THEN 'missing_id'
              WHEN bool_or(data_type = 'boolean' AND tidy IS NOT NULL AND flag IS NULL) THEN 'bad_flag'
              WHEN bool_or(data_type = 'date' AND tidy IS NOT NULL AND day IS NULL) THEN 'bad_date' END AS defect
  FROM {{export_cells}}
  GROUP BY line_no
)
SELECT line_no,
       coalesce(defect, if(line_no = min(line_no) OVER (PARTITION BY subscriber_id, defect), 'loaded', 'duplicate'))
         AS outcome,
       subscriber_id, join_date, arpu_last_month_inr, churn_flag_30d
FROM lines
