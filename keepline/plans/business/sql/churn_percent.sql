-- The aggregate for the 30-day churn rate in percent, rounded half up to 2 decimals.
(20000 * count(*) FILTER (churn_flag_30d) + count(churn_flag_30d)) // nullif(2 * count(churn_flag_30d), 0) / 100
