-- The leaf, counted from 0, that each distinct subscriber reaches in each tree of the saved model.
SELECT subscriber_id, tree_id,
       sum(if(kind = 'numeric', coalesce(try_cast(cell AS DOUBLE), fill_value, 0) > threshold,
              coalesce(cell, 'Missing') = category)::INTEGER << level)::BIGINT AS leaf
FROM {{subscriber_features}} JOIN model_features USING (feature) JOIN {{tree_splits}} USING (feature)
GROUP BY subscriber_id, tree_id
