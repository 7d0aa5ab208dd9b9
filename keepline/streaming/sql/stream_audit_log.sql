SELECT request_id, timestamp_utc, question_hash, question, privacy_status, validation_status, execution_status,
       result_status, row_count
FROM {{write_audit_log}}
