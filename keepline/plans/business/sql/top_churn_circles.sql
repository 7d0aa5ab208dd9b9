SELECT row_number() OVER (ORDER BY churn_rate_30d_pct DESC, circle)::INTEGER AS churn_rank, * EXCLUDE mean_arpu
FROM {{circle_figures}}
QUALIFY churn_rank <= 10
