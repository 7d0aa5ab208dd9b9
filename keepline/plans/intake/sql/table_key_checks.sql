WITH keys(table_name, key_columns, key) AS (
  SELECT 'subscribers', 'subscriber_id', subscriber_id FROM subscribers
  UNION ALL SELECT 'service_requests', 'sr_id', sr_id FROM service_requests
  UNION ALL SELECT 'network_sites', 'site_id', site_id FROM network_sites
  UNION ALL SELECT 'circle_monthly_kpi', 'month_end, circle_code', month_end || circle_code FROM circle_monthly_kpi
  UNION ALL SELECT 'circle_targets', 'circle_code', circle_code FROM circle_targets
  UNION ALL SELECT 'offer_catalogue', 'offer_code', offer_code FROM offer_catalogue
)
SELECT table_name, key_columns, count(*) AS row_count, count(DISTINCT key) AS distinct_keys,
       count(*) - count(key) AS missing_keys, count(key) - distinct_keys AS duplicate_keys,
       row_count = distinct_keys AS is_primary_key
FROM keys
GROUP BY table_name, key_columns
