SELECT * FROM circle_monthly_kpi QUALIFY month_end = max(month_end) OVER ()
