WITH judged AS (
  SELECT *, (churn_probability >= 0.5)::INTEGER AS predicted, unnest([0, 1]) AS class FROM model_scores
), classes AS (
  SELECT model_name, dataset, class::VARCHAR AS class_label,
         coalesce(avg((actual_churn = class)::INTEGER) FILTER (predicted = class), 0) AS "precision",
         coalesce(avg((predicted = class)::INTEGER) FILTER (actual_churn = class), 0) AS recall,
         coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1_score,
         count(*) FILTER (actual_churn = class) AS support
  FROM judged
  GROUP BY model_name, dataset, class
)
FROM classes
UNION ALL
SELECT model_name, dataset, 'macro avg', avg("precision"), avg(recall), avg(f1_score), sum(support)::BIGINT
FROM classes
GROUP BY model_name, dataset
UNION ALL
SELECT model_name, dataset, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes
GROUP BY model_name, dataset
