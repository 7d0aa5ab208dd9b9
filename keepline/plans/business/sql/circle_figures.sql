-- Churn and revenue of the distinct subscribers of each named circle.
SELECT trim(circle, {{white_space}}) AS circle, count(*) AS subscribers,
       count(*) FILTER (churn_flag_30d) AS churners_30d, {{churn_percent}} AS churn_rate_30d_pct,
       avg(arpu_last_month_inr) AS mean_arpu
FROM (SELECT DISTINCT * FROM subscribers)
WHERE trim(circle, {{white_space}}) <> ''
GROUP BY 1
