WITH cases AS (
  SELECT *, row_number() OVER (ORDER BY churn_risk_score DESC, subscriber_id) AS case_no
  FROM {{score_subscribers}}
  QUALIFY case_no <= 20
)
SELECT printf('HIGH_RISK_%03d', case_no) AS explanation_id,
       row_number() OVER (PARTITION BY case_no ORDER BY abs(shap_value) DESC, feature)::INTEGER AS reason_rank,
       churn_risk_score, feature,
       CASE kind WHEN 'numeric' THEN coalesce(try_cast(cell AS DOUBLE), fill_value, 0) END AS numeric_value,
       CASE kind WHEN 'categorical' THEN coalesce(cell, 'Missing') END AS category_value,
       shap_value, if(shap_value > 0, 'increases churn risk', 'decreases churn risk') AS direction
FROM cases
     JOIN {{subscriber_attributions}} USING (subscriber_id)
     JOIN {{subscriber_features}} USING (subscriber_id, feature)
     JOIN model_features USING (feature)
WHERE feature <> 'circle_code'
QUALIFY reason_rank <= 5
