WITH keyed AS (
  SELECT *, (SELECT count(DISTINCT sr_id) FROM service_requests WHERE subscriber_id = s.subscriber_id) AS requests
  FROM (SELECT DISTINCT * FROM subscribers) s
), banded AS (
  SELECT churn_flag_30d, 1 AS overall,
         CASE WHEN tenure_months <= 3 THEN 1 WHEN tenure_months <= 6 THEN 2 WHEN tenure_months <= 12 THEN 3
              WHEN tenure_months <= 24 THEN 4 WHEN tenure_months <= 36 THEN 5 WHEN tenure_months <= 60 THEN 6
              WHEN tenure_months > 60 THEN 7 END AS tenure_months,
         1 + (site_congestion_score >= 30)::INTEGER + (site_congestion_score >= 70)::INTEGER AS site_congestion_score,
         1 + (avg_sinr_db >= 5)::INTEGER + (avg_sinr_db >= 15)::INTEGER AS avg_sinr_db,
         1 + (arpu_last_month_inr >= 150)::INTEGER + (arpu_last_month_inr >= 250)::INTEGER AS arpu_last_month_inr,
         if(complaints_6m NOT IN (0, 1), 3, complaints_6m + 1) AS complaints_6m,
         if(unresolved_complaints NOT IN (0, 1), 3, unresolved_complaints + 1) AS unresolved_complaints,
         least(requests + 1, 3)::INTEGER AS request_count
  FROM keyed
)
SELECT analysis, band_no, count(*) AS subscribers, count(*) FILTER (churn_flag_30d) AS churners_30d,
       (20000 * churners_30d + count(*)) // (2 * count(*)) / 100 AS churn_rate_30d_pct
FROM banded UNPIVOT (band_no FOR analysis IN (* EXCLUDE churn_flag_30d))
GROUP BY analysis, band_no
