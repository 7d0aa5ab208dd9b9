SELECT feature, coalesce(display_label, replace(feature, '_', ' ')) AS display_label,
       row_number() OVER (ORDER BY avg(abs(shap_value)) DESC, feature)::INTEGER AS importance_rank,
       avg(abs(shap_value)) AS mean_abs_shap, avg(shap_value) AS mean_signed_shap
FROM {{subscriber_attributions}} JOIN model_features USING (feature)
GROUP BY feature, display_label
