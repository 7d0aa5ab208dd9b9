SELECT DISTINCT request_id,
       CASE WHEN NOT allowed THEN 'blocked'
            WHEN NOT regexp_matches(question, '(?i)shap|model explanation|(main|important) churn factors'
                                              || '|(what drives|what is driving|factors driving) churn') THEN 'data'
            WHEN regexp_matches(question, '(?i)(subscriber|employee) id|(phone|contact) number|email|salary')
              THEN 'explanation_refused'
            ELSE 'explanation' END AS route,
       CASE WHEN route <> 'data' THEN NULL
            WHEN question ILIKE '%circle%' AND question ILIKE '%churn%' THEN 'ranking'
            WHEN question ILIKE '%circle%' AND question ILIKE '%arpu%' THEN 'range'
            ELSE 'preview' END AS answer_kind,
       CASE WHEN route = 'data' THEN least(200, coalesce(try_cast(coalesce(
         nullif(regexp_extract(question, '(?i)(?:^|[^\pL\pN_])top[\s\v\x85\pZ]+(\d+)(?:$|[^\pL\pN_])', 1), ''),
         nullif(regexp_extract(question,
                               '(?i)(?:^|[^\pL\pN_])(\d+)[\s\v\x85\pZ]+(?:highest|lowest)(?:$|[^\pL\pN_])', 1), ''),
         '5') AS INTEGER), 200)) END AS top_n
FROM assistant_requests JOIN {{screen_questions}} USING (request_id)
