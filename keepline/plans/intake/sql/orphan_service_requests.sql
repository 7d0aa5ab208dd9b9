SELECT subscriber_id, count(*) AS row_count, count(DISTINCT sr_id) AS tickets,
       min(raised_date) AS first_raised, max(raised_date) AS last_raised
FROM service_requests ANTI JOIN subscribers USING (subscriber_id)
GROUP BY subscriber_id
