WITH network AS (
  SELECT trim(circle, {{white_space}}) AS circle, count(*) AS site_count,
         coalesce(sum(subscribers_served), 0)::BIGINT AS subscribers_served,
         avg(prb_utilisation_pct) AS avg_prb_utilisation_pct, avg(avg_sinr_db) AS avg_site_sinr_db,
         avg(drop_call_rate_pct) AS avg_site_drop_call_pct, avg(avg_throughput_mbps) AS avg_throughput_mbps,
         count(*) FILTER (congestion_flag) AS congested_sites,
         (20000 * congested_sites + site_count) // (2 * site_count) / 100 AS congested_site_pct
  FROM network_sites
  GROUP BY 1
)
SELECT network.*, monthly_churn_pct AS latest_kpi_churn_pct
FROM network LEFT JOIN {{latest_month_figures}} USING (circle)
WHERE circle <> ''
