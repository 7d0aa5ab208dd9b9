WITH counted AS (
  SELECT column_name, cell AS category_value, count(*) AS row_count, (SELECT count(*) FROM subscribers) AS total
  FROM {{business_cells}} JOIN {{stored_columns}} USING (table_name, column_name)
  WHERE table_name = 'subscribers' AND data_type = 'string'
  GROUP BY column_name, cell
)
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, category_value)::INTEGER AS value_rank,
       category_value, row_count, (20000 * row_count + total) // (2 * total) / 100 AS share_pct
FROM counted
QUALIFY value_rank <= 20
