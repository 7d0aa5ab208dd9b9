SELECT subscriber_id, count(sr_id) AS service_request_count,
       count(sr_id) FILTER (sla_breach_flag) AS sla_breach_count,
       count(sr_id) FILTER (reopened_flag) AS reopened_count,
       count(sr_id) FILTER (lower(trim(status, {{white_space}})) IS DISTINCT FROM 'closed') AS open_request_count,
       avg(csat_score) AS avg_csat_score
FROM (SELECT DISTINCT subscriber_id FROM subscribers) LEFT JOIN service_requests USING (subscriber_id)
GROUP BY subscriber_id
