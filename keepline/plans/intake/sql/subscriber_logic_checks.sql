WITH dated AS (
  SELECT *, churn_date - DATE '2026-08-31' AS days_ahead, DATE '2026-08-31' - join_date AS days_served
  FROM subscribers
), offences(check_name, severity, offends) AS (
  SELECT 'churn30_not_90', 'CRITICAL', churn_flag_30d AND churn_flag_90d IS NOT TRUE FROM dated
  UNION ALL SELECT 'churn30_late_date', 'CRITICAL', churn_flag_30d AND days_ahead > 30 FROM dated
  UNION ALL SELECT 'join_after_snapshot', 'CRITICAL', days_served < 0 FROM dated
  UNION ALL SELECT 'unresolved_exceeds_total', 'CRITICAL', unresolved_complaints > complaints_6m FROM dated
  UNION ALL SELECT 'redeemed_not_exposed', 'CRITICAL', offer_redeemed_90d AND offer_exposed_90d IS NOT TRUE FROM dated
  UNION ALL SELECT 'churner_without_date', 'HIGH', churn_flag_90d AND churn_date IS NULL FROM dated
  UNION ALL SELECT 'stayer_with_date', 'HIGH', NOT churn_flag_90d AND churn_date IS NOT NULL FROM dated
  UNION ALL SELECT 'churn_by_snapshot', 'HIGH', days_ahead <= 0 FROM dated
  UNION ALL SELECT 'churn_beyond_horizon', 'HIGH', days_ahead > 90 FROM dated
  UNION ALL SELECT 'join_missing', 'HIGH', join_date IS NULL FROM dated
  UNION ALL SELECT 'active_5g_without_device', 'HIGH', is_5g_active AND is_5g_device IS NOT TRUE FROM dated
  UNION ALL SELECT 'churner_without_reason', 'MEDIUM', churn_flag_90d AND churn_reason IS NULL FROM dated
  UNION ALL SELECT 'stayer_with_reason', 'MEDIUM', NOT churn_flag_90d AND churn_reason IS NOT NULL FROM dated
  UNION ALL SELECT 'tenure_mismatch', 'MEDIUM', abs(days_served / 30.4375 - tenure_months) > 1.5 FROM dated
)
SELECT check_name, severity, if(bool_or(offends), 'REVIEW', 'PASS') AS status, count(*) FILTER (offends) AS affected
FROM offences
GROUP BY check_name, severity
