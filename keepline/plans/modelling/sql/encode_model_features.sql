WITH cells AS (
  SELECT subscriber_id, feature, cell, data_type IN ('int', 'double') AS is_number,
         subscriber_id IN (SELECT subscriber_id FROM model_scores WHERE dataset = 'Train') AS trains
  FROM {{subscriber_features}} JOIN {{stored_columns}} ON feature = column_name AND table_name = 'subscribers'
  WHERE feature NOT IN ('join_date', 'mnp_enquiry_flag') AND NOT starts_with(feature, 'churn_')
), numbers AS (
  SELECT *, coalesce(try_cast(cell AS DOUBLE),
                     median(try_cast(cell AS DOUBLE)) FILTER (trains) OVER (PARTITION BY feature), 0) AS filled
  FROM cells
  WHERE is_number
), scales AS (
  SELECT feature, avg(filled) AS mean, coalesce(nullif(stddev_pop(filled), 0), 1) AS deviation
  FROM numbers
  WHERE trains
  GROUP BY feature
), modes AS (
  SELECT feature, cell AS most_frequent
  FROM cells
  WHERE trains AND cell IS NOT NULL AND NOT is_number
  GROUP BY feature, cell
  QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, cell) = 1
), categories AS (
  SELECT *, coalesce(cell, most_frequent, 'Missing') AS category
  FROM cells LEFT JOIN modes USING (feature)
  WHERE NOT is_number
)
SELECT subscriber_id, feature, category, bool_or(trains) OVER (PARTITION BY feature, category)::DOUBLE AS encoded_value
FROM categories
UNION ALL
SELECT subscriber_id, feature, NULL, (filled - mean) / deviation
FROM numbers JOIN scales USING (feature)
