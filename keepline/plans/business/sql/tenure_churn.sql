WITH bands(number, tenure_band, low, high) AS (
  VALUES (1, '0-3 months', 0, 3), (2, '4-6 months', 4, 6), (3, '7-12 months', 7, 12), (4, '13-24 months', 13, 24),
         (5, '25-36 months', 25, 36), (6, '37-60 months', 37, 60), (7, '61+ months', 61, 2147483647)
)
SELECT coalesce(number, 8) AS band_order, tenure_band, count(churn_flag_30d) AS subscribers,
       count(*) FILTER (churn_flag_30d) AS churners_30d, {{churn_percent}} AS churn_rate_30d_pct
FROM subscribers FULL JOIN bands ON tenure_months BETWEEN low AND high
GROUP BY number, tenure_band
