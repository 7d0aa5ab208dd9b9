WITH circles AS {{circle_figures}}, lines(answer_kind, line_no, circle, figure) AS (
  SELECT 'ranking', row_number() OVER (ORDER BY churn_rate_30d_pct DESC, circle), circle, churn_rate_30d_pct
  FROM circles
  UNION ALL
  (SELECT 'range', 1, circle, mean_arpu
   FROM circles WHERE mean_arpu IS NOT NULL ORDER BY mean_arpu DESC, circle LIMIT 1)
  UNION ALL
  (SELECT 'range', 2, circle, mean_arpu
   FROM circles WHERE mean_arpu IS NOT NULL ORDER BY mean_arpu, circle LIMIT 1)
)
SELECT request_id, line_no::INTEGER AS line_no, answer_kind, circle, figure
FROM {{route_questions}} JOIN lines USING (answer_kind)
WHERE answer_kind = 'range' OR line_no <= top_n
