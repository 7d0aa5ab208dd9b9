-- Every cell of each distinct subscriber, as tidy text.
SELECT subscriber_id, feature, nullif(trim(cell, {{white_space}}), '') AS cell
FROM (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM subscribers)
       UNPIVOT INCLUDE NULLS (cell FOR feature IN (* EXCLUDE subscriber_id))
