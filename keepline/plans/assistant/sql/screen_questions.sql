WITH screened AS (
  SELECT DISTINCT request_id, CASE
           WHEN coalesce(question, '') = '' THEN 'empty'
           WHEN regexp_matches(question, '(?i)(^|[^\pL\pN_])('
             || '(phone|mobile|email|contact number|pan number|passport number|bank account|password|pin|otp|api key'
             || '|secret token|wage|medical record|disciplinary record|performance review|employee evaluation'
             || '|(employee|emp|subscriber|staff|worker) (id|identifier))s?'
             || '|(bonus|(home|residential|personal) address)(es)?'
             || '|aadhaar|salary|salaries|compensation|payroll|pii|(contact|personal) details'
             || '|(personal|private|confidential|personally identifiable) information'
             || ')($|[^\pL\pN_])') THEN 'sensitive'
           ELSE 'passed' END AS verdict
  FROM assistant_requests
)
SELECT request_id, verdict = 'passed' AS allowed, verdict FROM screened
