SELECT subscriber_id, coalesce(stored.copies, 0) AS table_rows, coalesce(exported.copies, 0) AS csv_rows,
       CASE WHEN csv_rows = 0 THEN 'only_in_table' WHEN table_rows = 0 THEN 'only_in_csv'
            ELSE 'count_differs' END AS finding
FROM (SELECT subscriber_id, count(*) AS copies FROM subscribers GROUP BY ALL) stored
     FULL JOIN (SELECT subscriber_id, count(*) AS copies FROM subscribers_csv GROUP BY ALL) exported
     USING (subscriber_id)
WHERE subscriber_id IS NOT NULL AND table_rows <> csv_rows
