WITH counted AS (
  SELECT column_name, count(*) FILTER (CASE
           WHEN column_name = 'avg_sinr_db' THEN number NOT BETWEEN -30 AND 50
           WHEN column_name IN ('drop_call_rate_pct', 'site_congestion_score', 'outgoing_to_competitor_pct')
             THEN number NOT BETWEEN 0 AND 100
           ELSE number < 0 END) AS affected
  FROM {{subscriber_numbers}}
  GROUP BY column_name
)
SELECT 'range_' || column_name AS check_name, if(column_name = 'avg_sinr_db', 'MEDIUM', 'HIGH') AS severity,
       if(affected = 0, 'PASS', 'REVIEW') AS status, affected
FROM counted
