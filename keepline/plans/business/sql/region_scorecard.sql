WITH observed AS (
  SELECT nullif(trim(circle, {{white_space}}), '') AS circle,
         nullif(trim(circle_code, {{white_space}}), '') AS circle_code,
         nullif(trim(zone, {{white_space}}), '') AS zone,
         count(*) AS subscribers, count(*) FILTER (churn_flag_30d) AS churners_30d,
         {{churn_percent}} AS churn_rate_30d_pct,
         avg(arpu_last_month_inr) AS avg_arpu_inr, avg(complaints_6m) AS avg_complaints_6m,
         avg(unresolved_complaints) AS avg_unresolved_complaints, avg(avg_sinr_db) AS avg_sinr_db,
         avg(site_congestion_score) AS avg_congestion_score
  FROM subscribers
  GROUP BY 1, 2, 3
)
SELECT row_number() OVER (ORDER BY churn_rate_30d_pct DESC, monthly_churn_pct DESC,
                                   observed.circle, observed.circle_code, observed.zone)::INTEGER AS sample_churn_rank,
       observed.*, closing_base, churned_subscribers, monthly_churn_pct AS latest_kpi_churn_pct,
       arpu_inr AS latest_kpi_arpu_inr, port_out_requests, complaints_logged, churn_ceiling_fy27_pct,
       retention_budget_lakh, budget_utilised_lakh,
       nullif(trim(review_status, {{white_space}}), '') AS review_status,
       round(monthly_churn_pct::DECIMAL(28, 10) - churn_ceiling_fy27_pct::DECIMAL(28, 10), 2)::DOUBLE
         AS above_churn_ceiling_pct_points
FROM observed LEFT JOIN {{latest_month_figures}} USING (circle) LEFT JOIN circle_targets USING (circle)
