SELECT DISTINCT subscriber_id,
       coalesce(arpu_6m_avg_inr, arpu_3m_avg_inr, arpu_last_month_inr) AS monthly_value_basis_inr,
       CASE WHEN arpu_6m_avg_inr IS NOT NULL THEN '6M Average ARPU'
            WHEN arpu_3m_avg_inr IS NOT NULL THEN '3M Average ARPU'
            WHEN arpu_last_month_inr IS NOT NULL THEN 'Last-Month ARPU' ELSE 'Unavailable' END AS monthly_value_source,
       12 * monthly_value_basis_inr AS revenue_proxy_12m_inr
FROM subscribers
