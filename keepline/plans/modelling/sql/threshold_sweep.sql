WITH counted AS (
  SELECT model_name, step / 100 AS threshold,
         count(*) FILTER (churn_probability < step / 100 AND actual_churn = 0) AS tn,
         count(*) FILTER (churn_probability >= step / 100 AND actual_churn = 0) AS fp,
         count(*) FILTER (churn_probability < step / 100 AND actual_churn = 1) AS fn,
         count(*) FILTER (churn_probability >= step / 100 AND actual_churn = 1) AS tp
  FROM (SELECT *, unnest(range(5, 96)) AS step FROM model_scores WHERE dataset = 'Validation')
  GROUP BY model_name, step
)
SELECT model_name, threshold, (tp + tn) / (tn + fp + fn + tp) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score, tn, fp, fn, tp
FROM counted
