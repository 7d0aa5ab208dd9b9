SELECT DISTINCT subscriber_id, nullif(trim(circle, {{white_space}}), '') AS circle, churn_risk_score
FROM subscribers JOIN {{score_subscribers}} USING (subscriber_id)
WHERE predicted_churn = 1
