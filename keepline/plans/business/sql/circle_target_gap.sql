WITH gaps AS (
  SELECT *, round(churn_actual_pct::DECIMAL(28, 10) - churn_ceiling_fy27_pct::DECIMAL(28, 10), 2)::DOUBLE AS gap
  FROM circle_targets
)
SELECT circle, row_number() OVER (ORDER BY gap DESC, circle)::INTEGER AS gap_rank, churn_actual_pct,
       churn_ceiling_fy27_pct, gap AS gap_vs_ceiling_pct_points,
       nullif(trim(review_status, {{white_space}}), '') AS review_status
FROM gaps
