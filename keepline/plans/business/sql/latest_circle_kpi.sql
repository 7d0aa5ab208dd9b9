SELECT circle, row_number() OVER (ORDER BY monthly_churn_pct DESC, circle)::INTEGER AS churn_rank, month_end,
       monthly_churn_pct, arpu_inr, port_out_requests, complaints_logged
FROM {{latest_month_figures}}
