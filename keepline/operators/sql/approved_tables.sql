-- The tables that the assistant may read.
['subscribers', 'service_requests', 'network_sites', 'circle_monthly_kpi', 'circle_targets', 'offer_catalogue']
