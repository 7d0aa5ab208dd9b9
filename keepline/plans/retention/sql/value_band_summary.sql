SELECT customer_value_band, count(*) AS customers, avg(monthly_value_basis_inr) AS avg_monthly_value_inr,
       avg(revenue_proxy_12m_inr) AS avg_revenue_proxy_12m_inr,
       median(revenue_proxy_12m_inr) AS median_revenue_proxy_12m_inr,
       100 * avg(churn_flag_30d::INTEGER) AS churn_30d_pct
FROM {{prepare_customer_value}} JOIN (SELECT DISTINCT * FROM subscribers) USING (subscriber_id)
GROUP BY customer_value_band
