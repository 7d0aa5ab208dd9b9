-- Every cell of the six business tables, as text.
SELECT 'subscribers' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM subscribers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL SELECT 'service_requests', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM service_requests) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL SELECT 'network_sites', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM network_sites) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL SELECT 'circle_monthly_kpi', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM circle_monthly_kpi) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL SELECT 'circle_targets', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM circle_targets) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL SELECT 'offer_catalogue', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM offer_catalogue) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
