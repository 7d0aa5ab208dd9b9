WITH correlated AS (
  SELECT column_name AS feature, nullif(corr(number, churned::INTEGER), 'nan'::DOUBLE) AS correlation,
         count(number) AS non_missing_rows
  FROM {{subscriber_numbers}}
  WHERE column_name NOT IN
    ('plan_validity_days', 'arpu_6m_avg_inr', 'data_gb_3m_avg', 'sms_count_last_month', 'num_services')
  GROUP BY column_name
  HAVING count(DISTINCT number) > 1
)
SELECT feature, row_number() OVER (ORDER BY abs(correlation) DESC, feature)::INTEGER AS strength_rank,
       correlation, abs(correlation) AS absolute_correlation, non_missing_rows
FROM correlated
