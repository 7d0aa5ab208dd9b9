WITH members(analysis, segment, belongs, churned) AS (
  SELECT 'Offer Exposure', 'Not Exposed', NOT offer_exposed_90d, churn_flag_30d FROM subscribers
  UNION ALL SELECT 'Offer Exposure', 'Exposed', offer_exposed_90d, churn_flag_30d FROM subscribers
  UNION ALL SELECT 'Offer Redemption', 'Exposed - Not Redeemed', offer_exposed_90d AND NOT offer_redeemed_90d,
                   churn_flag_30d FROM subscribers
  UNION ALL SELECT 'Offer Redemption', 'Exposed - Redeemed', offer_exposed_90d AND offer_redeemed_90d,
                   churn_flag_30d FROM subscribers
)
SELECT analysis, segment, count(*) FILTER (belongs) AS customers, count(*) FILTER (belongs AND churned) AS churners,
       100 * avg(churned::INTEGER) FILTER (belongs) AS churn_pct
FROM members
GROUP BY analysis, segment
