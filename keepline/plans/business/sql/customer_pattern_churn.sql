WITH bands(analysis, segment, low, high) AS (
  VALUES ('ARPU band', '<₹150', '-inf'::DOUBLE, 150::DOUBLE), ('ARPU band', '₹150-₹249.99', 150, 250),
         ('ARPU band', '₹250+', 250, 'inf'),
         ('Average recharge gap', '<30 days', '-inf', 30), ('Average recharge gap', '30-59 days', 30, 60),
         ('Average recharge gap', '60-89 days', 60, 90), ('Average recharge gap', '90+ days', 90, 'inf'),
         ('Days since last recharge', '0-7 days', 0, 8), ('Days since last recharge', '8-30 days', 8, 31),
         ('Days since last recharge', '31-60 days', 31, 61), ('Days since last recharge', '61+ days', 61, 'inf')
), measured(measure, value, churn_flag_30d) AS (
  SELECT 'ARPU band', arpu_last_month_inr, churn_flag_30d FROM subscribers
  UNION ALL SELECT 'Average recharge gap', avg_recharge_gap_days, churn_flag_30d FROM subscribers
  UNION ALL SELECT 'Days since last recharge', days_since_last_recharge, churn_flag_30d FROM subscribers
), valued AS (
  SELECT churn_flag_30d,
         CASE WHEN payment_failures_6m = 0 THEN '0 failures' WHEN payment_failures_6m = 1 THEN '1 failure'
              WHEN payment_failures_6m > 1 THEN '2+ failures' ELSE 'Unknown' END AS "Payment failures",
         nullif(trim(plan_type, {{white_space}}), '') AS "Plan type",
         ['False', 'True'][is_5g_active::INTEGER + 1] AS "5G active",
         ['False', 'True'][autopay_enabled::INTEGER + 1] AS "Autopay enabled",
         ['False', 'True'][family_plan_flag::INTEGER + 1] AS "Family plan",
         num_services::VARCHAR AS "Number of services"
  FROM subscribers
), segmented AS (
  SELECT coalesce(analysis, measure) AS analysis, segment, churn_flag_30d
  FROM measured FULL JOIN bands ON measure = analysis AND value >= low AND value < high
  UNION ALL BY NAME
  FROM valued UNPIVOT INCLUDE NULLS (segment FOR analysis IN (* EXCLUDE churn_flag_30d))
)
SELECT analysis, segment, count(churn_flag_30d) AS subscribers, count(*) FILTER (churn_flag_30d) AS churners_30d,
       {{churn_percent}} AS churn_rate_30d_pct
FROM segmented
GROUP BY analysis, segment
