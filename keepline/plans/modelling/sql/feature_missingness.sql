SELECT row_number() OVER (ORDER BY missing_count DESC, column_name)::INTEGER AS missing_rank,
       column_name AS feature, missing_count, missing_pct
FROM {{profile_source_tables}}
WHERE table_name = 'subscribers' AND missing_count > 0 AND NOT starts_with(column_name, 'churn_')
  AND column_name NOT IN ('subscriber_id', 'join_date', 'mnp_enquiry_flag')
