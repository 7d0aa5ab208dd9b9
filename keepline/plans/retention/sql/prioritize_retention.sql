WITH ranked AS (
  SELECT *, count(*) OVER () AS scores, count(revenue_proxy_12m_inr) OVER () AS proxies,
         rank() OVER (ORDER BY churn_risk_score)
           + (count(*) OVER (PARTITION BY churn_risk_score) - 1) / 2 AS risk_place,
         CASE WHEN revenue_proxy_12m_inr IS NOT NULL THEN rank() OVER (ORDER BY revenue_proxy_12m_inr)
           + (count(*) OVER (PARTITION BY revenue_proxy_12m_inr) - 1) / 2 END AS value_place,
         row_number() OVER (ORDER BY churn_risk_score DESC, subscriber_id) AS risk_rank
  FROM {{score_subscribers}} JOIN {{prepare_customer_value}} USING (subscriber_id)
)
SELECT subscriber_id, churn_risk_score, revenue_proxy_12m_inr, customer_value_band,
       risk_place / scores AS risk_percentile, value_place / proxies AS value_percentile,
       100 * risk_percentile * value_percentile AS priority_score, risk_rank,
       ceil(10 * risk_rank / scores)::INTEGER AS risk_decile, {{priority_segment}} AS segment,
       row_number() OVER (ORDER BY risk_place * value_place DESC, subscriber_id) AS overall_priority_rank
FROM ranked
