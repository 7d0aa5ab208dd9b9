WITH sweep AS {{threshold_sweep}}
SELECT model_name, 'Maximum F1' AS strategy, * EXCLUDE model_name
FROM sweep
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1_score DESC, threshold) = 1
UNION ALL
SELECT model_name, 'Recall >= 80%', * EXCLUDE model_name
FROM sweep
WHERE recall >= 0.8
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY precision DESC, threshold) = 1
