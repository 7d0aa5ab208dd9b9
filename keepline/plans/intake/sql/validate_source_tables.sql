WITH circles AS (
  SELECT DISTINCT table_name, trim(cell, {{white_space}}) AS circle
  FROM {{business_cells}}
  WHERE column_name = 'circle'
), keys AS (
  SELECT * FROM {{table_key_checks}} WHERE table_name IN ('subscribers', 'network_sites')
), checks(table_name, check_name, severity, affected) AS (
  SELECT table_name, 'duplicate_rows', 'HIGH', duplicate_rows FROM {{table_summary}}
  UNION ALL SELECT table_name, 'empty_columns', 'MEDIUM', count(*) FILTER (unique_non_null = 0)
            FROM {{profile_source_tables}} GROUP BY table_name
  UNION ALL SELECT table_name, 'missing_key', 'CRITICAL', missing_keys FROM keys
  UNION ALL SELECT table_name, 'duplicate_key', 'CRITICAL', duplicate_keys FROM keys
  UNION ALL SELECT 'service_requests', 'unknown_subscriber', 'CRITICAL', count(subscriber_id)
            FROM service_requests ANTI JOIN subscribers USING (subscriber_id)
  UNION ALL SELECT other.table_name, 'missing_circles', 'MEDIUM', count(*) - count(held.circle)
            FROM (SELECT DISTINCT table_name FROM circles WHERE table_name <> 'subscribers') other
                 JOIN circles served ON served.table_name = 'subscribers' AND served.circle <> ''
                 LEFT JOIN circles held ON held.table_name = other.table_name AND held.circle = served.circle
            GROUP BY other.table_name
  UNION ALL SELECT 'subscribers', check_name, severity, affected FROM {{subscriber_logic_checks}}
  UNION ALL SELECT 'subscribers', check_name, severity, affected FROM {{subscriber_range_checks}}
)
SELECT table_name, check_name, severity, if(affected = 0, 'PASS', 'REVIEW') AS status, affected
FROM checks
