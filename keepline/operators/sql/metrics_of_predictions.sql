-- All metrics per model and data set of a relation named predictions, which the including statement defines
-- with the columns of model_scores and a threshold.
WITH placed AS (
  SELECT model_name, dataset, threshold, actual_churn = 1 AS churned, churn_probability >= threshold AS flagged,
         rank() OVER (same_set ORDER BY churn_probability)
           + (count(*) OVER (PARTITION BY model_name, dataset, churn_probability) - 1) / 2 AS mean_rank,
         avg(actual_churn) OVER (same_set ORDER BY churn_probability DESC) AS precision_here,
         row_number() OVER (same_set ORDER BY churn_probability DESC, subscriber_id)
           <= ceil(count(*) OVER same_set / 10) AS in_top
  FROM predictions
  WINDOW same_set AS (PARTITION BY model_name, dataset)
)
SELECT model_name, dataset, threshold, count(*) AS row_count,
       count(*) FILTER (NOT flagged AND NOT churned) AS tn, count(*) FILTER (flagged AND NOT churned) AS fp,
       count(*) FILTER (NOT flagged AND churned) AS fn, count(*) FILTER (flagged AND churned) AS tp,
       (tp + tn) / row_count AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
       (avg(mean_rank) FILTER (churned) - (tp + fn + 1) / 2) / nullif(tn + fp, 0) AS roc_auc,
       CASE WHEN tn + fp > 0 THEN avg(precision_here) FILTER (churned) END AS pr_auc,
       count(*) FILTER (in_top AND churned) AS top10_churners,
       coalesce(top10_churners / nullif(tp + fn, 0), 0) AS recall_at_top10,
       recall_at_top10 * row_count / count(*) FILTER (in_top) AS lift_at_top10
FROM placed
GROUP BY model_name, dataset, threshold
