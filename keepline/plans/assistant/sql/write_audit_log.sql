WITH statements AS {{extract_sql}}, judged AS (
  SELECT *, CASE WHEN route = 'blocked' THEN ['NOT_RUN', 'NOT_RUN', 'BLOCKED']
                 WHEN route <> 'data' THEN ['NOT_APPLICABLE', 'NOT_RUN', 'SUCCESS']
                 WHEN coalesce(trim(llm_response, {{white_space}}), '') = '' THEN ['UNKNOWN', 'FAILED', 'ERROR']
                 WHEN verdict <> 'passed' THEN ['BLOCKED', 'NOT_RUN', 'BLOCKED']
                 WHEN db_error IS NOT NULL THEN ['UNKNOWN', 'FAILED', 'ERROR']
                 ELSE ['PASSED', 'PASSED', 'SUCCESS'] END AS statuses
  FROM (SELECT DISTINCT * FROM assistant_requests)
       JOIN {{route_questions}} USING (request_id)
       JOIN {{guard_verdicts}} USING (request_id)
)
SELECT request_id, requested_at AS timestamp_utc, left(sha256(coalesce(question, '')), 16) AS question_hash,
       if(route = 'blocked', '[REDACTED: privacy blocked]', question) AS question,
       if(route = 'blocked', 'BLOCKED', 'PASSED') AS privacy_status,
       if(statuses[2] = 'PASSED', sql_text, '') AS sql_generated,
       statuses[1] AS validation_status, statuses[2] AS execution_status, runtime_seconds,
       if(statuses[2] = 'PASSED', least(coalesce(db_rows, 0), 200), 0) AS row_count,
       statuses[3] AS result_status, llm_name
FROM judged
