WITH segmented AS (
  SELECT churn_flag_30d,
         CASE service_request_count WHEN 0 THEN '0 requests' WHEN 1 THEN '1 request' ELSE '2+ requests' END
           AS "Service request count",
         if(sla_breach_count > 0, '1+ SLA breach', 'No SLA breach') AS "SLA breach",
         if(open_request_count > 0, '1+ open request', 'No open request') AS "Open service request",
         if(reopened_count > 0, '1+ reopened request', 'No reopened request') AS "Reopened service request"
  FROM subscribers JOIN {{subscriber_ticket_features}} USING (subscriber_id)
)
SELECT analysis, segment, count(*) AS subscribers, count(*) FILTER (churn_flag_30d) AS churners_30d,
       {{churn_percent}} AS churn_rate_30d_pct
FROM segmented UNPIVOT (segment FOR analysis IN (* EXCLUDE churn_flag_30d))
GROUP BY analysis, segment
