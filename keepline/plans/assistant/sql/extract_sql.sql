WITH steps AS (
  SELECT DISTINCT request_id,
         trim(CASE WHEN regexp_matches(llm_response, '(?is)```sql.*```')
                     THEN regexp_extract(llm_response, '(?is)```sql(.*?)```', 1)
                   WHEN llm_response LIKE '%```%```%' THEN split_part(llm_response, '```', 2)
                   ELSE llm_response END, {{white_space}}) AS body,
         regexp_replace(body, '(?i)^(sql query|sql|query)[\s\v\x85\pZ]*:', '') AS unlabelled,
         regexp_extract(unlabelled, '(?is)(?:^|[^\pL\pN_])(select(?:$|[^\pL\pN_].*))', 1) AS from_select
  FROM assistant_requests
)
SELECT request_id,
       trim(replace(if(from_select = '', unlabelled, from_select), '```', ''), {{white_space}}) AS sql_text
FROM steps
