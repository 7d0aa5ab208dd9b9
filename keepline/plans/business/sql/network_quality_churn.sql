WITH bands(analysis, number, segment, low, high) AS (
  VALUES ('SINR quality', 1, '<5 dB', '-inf'::DOUBLE, 5::DOUBLE), ('SINR quality', 2, '5-14.9 dB', 5, 15),
         ('SINR quality', 3, '15+ dB', 15, 'inf'),
         ('Congestion score', 1, '<30', '-inf', 30), ('Congestion score', 2, '30-69.9', 30, 70),
         ('Congestion score', 3, '70+', 70, 'inf'),
         ('Drop-call rate', 1, '<0.5%', '-inf', 0.5), ('Drop-call rate', 2, '0.5-0.99%', 0.5, 1),
         ('Drop-call rate', 3, '1.0%+', 1, 'inf')
), measured(measure, value, churn_flag_30d) AS (
  SELECT 'SINR quality', avg_sinr_db, churn_flag_30d FROM subscribers
  UNION ALL SELECT 'Congestion score', site_congestion_score, churn_flag_30d FROM subscribers
  UNION ALL SELECT 'Drop-call rate', drop_call_rate_pct, churn_flag_30d FROM subscribers
)
SELECT coalesce(analysis, measure) AS analysis, coalesce(number, 4) AS band_order, segment,
       count(churn_flag_30d) AS subscribers, count(*) FILTER (churn_flag_30d) AS churners_30d,
       {{churn_percent}} AS churn_rate_30d_pct
FROM measured FULL JOIN bands ON measure = analysis AND value >= low AND value < high
GROUP BY 1, 2, 3
