SELECT subscriber_id, churn_flag_90d, churn_date, (churn_date - DATE '2026-08-31')::INTEGER AS days_after_snapshot
FROM subscribers
WHERE churn_flag_30d AND churn_date > DATE '2026-09-30'
