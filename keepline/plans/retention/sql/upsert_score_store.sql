WITH initial AS (
  SELECT DISTINCT ON (subscriber_id) * FROM model_scores ORDER BY subscriber_id, model_name DESC
)
SELECT subscriber_id, coalesce(churn_risk_score, churn_probability) AS churn_probability_30d, risk_decile,
       revenue_proxy_12m_inr, if(churn_risk_score IS NULL, model_name, 'saved') AS model_version,
       coalesce(model_name, 'saved') AS first_version
FROM initial FULL JOIN {{prioritize_retention}} USING (subscriber_id)
