SELECT subscriber_id, sum(leaf_values[leaf + 1]) AS margin, 1 / (1 + exp(-margin)) AS churn_risk_score,
       (churn_risk_score >= 0.49)::INTEGER AS predicted_churn
FROM {{reached_leaves}} JOIN model_trees USING (tree_id)
GROUP BY subscriber_id
