SELECT subscriber_id, count(*) AS service_request_count, count(*) FILTER (sla_breach_flag) AS sla_breach_count,
       count(*) FILTER (reopened_flag) AS reopened_count,
       count(*) FILTER (lower(trim(status, {{white_space}})) IS DISTINCT FROM 'closed') AS open_request_count,
       avg(csat_score) AS avg_csat_score, max(raised_date) AS last_raised
FROM (SELECT DISTINCT * FROM service_requests)
WHERE subscriber_id IS NOT NULL
GROUP BY subscriber_id
