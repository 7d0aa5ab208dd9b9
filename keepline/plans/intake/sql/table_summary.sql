WITH variants(table_name, distinct_rows) AS (
  SELECT 'subscribers', count(*) FROM (SELECT DISTINCT * FROM subscribers)
  UNION ALL SELECT 'service_requests', count(*) FROM (SELECT DISTINCT * FROM service_requests)
  UNION ALL SELECT 'network_sites', count(*) FROM (SELECT DISTINCT * FROM network_sites)
  UNION ALL SELECT 'circle_monthly_kpi', count(*) FROM (SELECT DISTINCT * FROM circle_monthly_kpi)
  UNION ALL SELECT 'circle_targets', count(*) FROM (SELECT DISTINCT * FROM circle_targets)
  UNION ALL SELECT 'offer_catalogue', count(*) FROM (SELECT DISTINCT * FROM offer_catalogue)
), cells AS (
  SELECT table_name, count(DISTINCT column_name)::INTEGER AS column_count, count(*) AS all_cells,
         count(*) - count(cell) AS missing_cells
  FROM {{business_cells}}
  GROUP BY table_name
)
SELECT table_name, row_count, column_count, row_count - distinct_rows AS duplicate_rows, distinct_keys,
       missing_cells, (20000 * missing_cells + all_cells) // (2 * all_cells) / 100 AS missing_pct
FROM {{table_key_checks}} JOIN variants USING (table_name) JOIN cells USING (table_name)
