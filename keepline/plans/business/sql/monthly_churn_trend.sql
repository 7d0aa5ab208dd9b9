WITH totals AS (
  SELECT month_end,
         coalesce(sum(COLUMNS(['closing_base', 'gross_adds', 'churned_subscribers', 'net_adds', 'port_in_requests',
                               'port_out_requests', 'complaints_logged'])), 0)::BIGINT,
         coalesce(sum(arpu_inr * closing_base), 0) AS revenue
  FROM circle_monthly_kpi
  GROUP BY month_end
)
SELECT * EXCLUDE revenue,
       (20000 * churned_subscribers + closing_base) // nullif(2 * closing_base, 0) / 100 AS weighted_churn_pct,
       revenue / nullif(closing_base, 0) AS weighted_arpu_inr, port_in_requests - port_out_requests AS net_porting
FROM totals
