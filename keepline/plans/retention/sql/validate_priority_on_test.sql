WITH tested AS (
  SELECT model_name, actual_churn, churn_probability, arpu_6m_avg_inr, 12 * arpu_6m_avg_inr AS proxy,
         ceil(10 * row_number() OVER (model ORDER BY churn_probability DESC, subscriber_id) / count(*) OVER model)
           AS risk_decile
  FROM model_scores LEFT JOIN (SELECT DISTINCT * FROM subscribers) USING (subscriber_id)
  WHERE dataset = 'Test'
  WINDOW model AS (PARTITION BY model_name)
)
SELECT model_name, {{priority_segment}} AS segment, count(*) AS customers,
       sum(actual_churn)::BIGINT AS actual_churners, 100 * avg(actual_churn) AS actual_churn_pct,
       avg(churn_probability) AS avg_risk_score, avg(arpu_6m_avg_inr) AS avg_monthly_value_inr,
       avg(proxy) AS avg_12m_revenue_proxy_inr
FROM (SELECT *, {{value_band}} AS customer_value_band FROM tested)
GROUP BY 1, 2
