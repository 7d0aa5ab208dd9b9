WITH placed AS (
  SELECT *, avg(actual_churn) OVER model AS overall_rate, sum(actual_churn) OVER model AS all_churners,
         10 * (row_number() OVER (model ORDER BY churn_probability DESC, subscriber_id) - 1)
           // count(*) OVER model + 1 AS decile
  FROM model_scores
  WHERE dataset = 'Test'
  WINDOW model AS (PARTITION BY model_name)
)
SELECT model_name, decile::INTEGER AS risk_decile, count(*) AS customers, sum(actual_churn)::BIGINT AS churners,
       avg(actual_churn) AS churn_rate, avg(churn_probability) AS average_score,
       churn_rate / nullif(overall_rate, 0) AS lift,
       sum(sum(actual_churn)) OVER (PARTITION BY model_name ORDER BY decile)::BIGINT AS cumulative_churners,
       cumulative_churners / nullif(all_churners, 0) AS cumulative_capture
FROM placed
GROUP BY model_name, decile, overall_rate, all_churners
