SELECT segment, count(*) AS customers, avg(revenue_proxy_12m_inr) / 12 AS avg_monthly_value_inr,
       avg(revenue_proxy_12m_inr) AS avg_12m_revenue_proxy_inr, avg(churn_risk_score) AS avg_churn_risk_score,
       avg(priority_score) AS avg_priority_score, 100 * avg(churn_flag_30d::INTEGER) AS actual_30d_churn_pct
FROM {{prioritize_retention}} JOIN (SELECT DISTINCT * FROM subscribers) USING (subscriber_id)
GROUP BY segment
