SELECT privacy_status, validation_status, execution_status, result_status, count(*) AS requests,
       count(DISTINCT question_hash) AS distinct_questions, sum(row_count)::BIGINT AS rows_returned,
       avg(runtime_seconds) AS avg_runtime_seconds, max(runtime_seconds) AS max_runtime_seconds
FROM {{write_audit_log}}
GROUP BY ALL
