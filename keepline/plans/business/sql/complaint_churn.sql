WITH segmented(analysis, segment, churn_flag_30d) AS (
  SELECT 'Complaints in last 6 months',
         CASE WHEN complaints_6m = 0 THEN '0 complaints' WHEN complaints_6m = 1 THEN '1 complaint'
              WHEN complaints_6m > 1 THEN '2+ complaints' ELSE 'Unknown' END, churn_flag_30d
  FROM subscribers
  UNION ALL
  SELECT 'Unresolved complaints',
         CASE WHEN unresolved_complaints = 0 THEN '0 unresolved' WHEN unresolved_complaints = 1 THEN '1 unresolved'
              WHEN unresolved_complaints > 1 THEN '2+ unresolved' ELSE 'Unknown' END, churn_flag_30d
  FROM subscribers
)
SELECT analysis, segment, count(*) AS subscribers, count(*) FILTER (churn_flag_30d) AS churners_30d,
       {{churn_percent}} AS churn_rate_30d_pct
FROM segmented
GROUP BY analysis, segment
