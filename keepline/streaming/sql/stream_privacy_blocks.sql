SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, count(*) AS requests,
       count(*) FILTER (verdict = 'empty') AS empty_questions,
       count(*) FILTER (verdict = 'sensitive') AS sensitive_questions,
       (20000 * count(*) FILTER (NOT allowed) + requests) // (2 * requests) / 100 AS blocked_pct
FROM (SELECT DISTINCT request_id, requested_at FROM assistant_requests) JOIN {{screen_questions}} USING (request_id)
GROUP BY hour_start
