WITH reasons AS (
  SELECT subscriber_id, shap_value, coalesce(display_label, replace(feature, '_', ' ')) AS label,
         row_number() OVER (PARTITION BY subscriber_id ORDER BY abs(shap_value) DESC, feature) AS reason_rank
  FROM {{subscriber_attributions}} JOIN model_features USING (feature)
  WHERE feature <> 'circle_code'
  QUALIFY reason_rank <= 5
), worded AS (
  SELECT subscriber_id, string_agg(label, '; ' ORDER BY reason_rank) FILTER (shap_value > 0) AS raising,
         string_agg(label, '; ' ORDER BY reason_rank) FILTER (shap_value <= 0) AS lowering
  FROM reasons
  GROUP BY subscriber_id
)
SELECT subscriber_id, segment, overall_priority_rank, churn_risk_score, revenue_proxy_12m_inr,
       coalesce(raising, '') AS raising, coalesce(lowering, '') AS lowering,
       recommended_offer, expected_uplift_pct, cost_per_sub_inr
FROM {{prioritize_retention}} LEFT JOIN worded USING (subscriber_id) JOIN {{match_retention_offers}} USING (subscriber_id)
WHERE segment <> 'Standard Monitoring'
