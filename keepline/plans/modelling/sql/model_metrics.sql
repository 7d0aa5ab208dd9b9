WITH predictions AS (SELECT *, 0.5::DOUBLE AS threshold FROM model_scores)
SELECT * EXCLUDE (threshold, top10_churners) FROM {{metrics_of_predictions}}
