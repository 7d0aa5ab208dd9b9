SELECT sr_category, count(subscriber_id) AS subscribers, count(churn_flag_30d) AS matched_subscribers,
       count(*) FILTER (churn_flag_30d) AS churners_30d, {{churn_percent}} AS churn_rate_30d_pct
FROM (SELECT DISTINCT nullif(trim(sr_category, {{white_space}}), '') AS sr_category, subscriber_id
      FROM service_requests)
     LEFT JOIN (SELECT DISTINCT subscriber_id, churn_flag_30d FROM subscribers) USING (subscriber_id)
GROUP BY sr_category
