SELECT count(*) AS total_subscribers, count(*) FILTER (churn_flag_30d) AS churners_30d,
       {{churn_percent}} AS churn_rate_30d_pct,
       count(*) FILTER (churn_flag_90d) AS churners_90d, count(*) - count(churn_flag_90d) AS unknown_90d,
       (20000 * churners_90d + count(*)) // nullif(2 * count(*), 0) / 100 AS churn_rate_90d_pct,
       count(*) FILTER (NOT churn_flag_30d) / nullif(churners_30d, 0) AS imbalance_ratio
FROM subscribers
