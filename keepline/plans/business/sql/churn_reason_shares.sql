WITH counted AS (
  SELECT trim(churn_reason, {{white_space}}) AS reason, count(*) AS customers, sum(count(*)) OVER () AS total
  FROM subscribers
  WHERE reason <> ''
  GROUP BY reason
)
SELECT reason AS churn_reason, row_number() OVER (ORDER BY customers DESC, reason)::INTEGER AS reason_rank,
       customers, (20000 * customers + total) // (2 * total) / 100 AS share_pct
FROM counted
