WITH statements AS (SELECT DISTINCT submission_id, sql_text FROM sql_submissions)
SELECT submission_id, verdict FROM {{guard_verdicts}}
