SELECT DISTINCT model_name, churn_probability AS threshold,
       sum(actual_churn) OVER reaching::BIGINT AS tp, sum(1 - actual_churn) OVER reaching::BIGINT AS fp,
       tp / nullif(sum(actual_churn) OVER model, 0) AS true_positive_rate,
       fp / nullif(sum(1 - actual_churn) OVER model, 0) AS false_positive_rate, tp / (tp + fp) AS precision
FROM model_scores
WHERE dataset = 'Test'
WINDOW model AS (PARTITION BY model_name), reaching AS (PARTITION BY model_name ORDER BY churn_probability DESC)
