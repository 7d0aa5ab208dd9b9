WITH predictions AS (
  SELECT DISTINCT subscriber_id, 'saved' AS model_name, 'Test' AS dataset, churn_flag_30d::INTEGER AS actual_churn,
         churn_risk_score AS churn_probability, 0.49::DOUBLE AS threshold
  FROM subscribers JOIN {{score_subscribers}} USING (subscriber_id)
  WHERE subscriber_id IN (SELECT subscriber_id FROM model_scores WHERE dataset = 'Test')
)
SELECT * EXCLUDE (model_name, dataset, row_count, top10_churners) FROM {{metrics_of_predictions}}
