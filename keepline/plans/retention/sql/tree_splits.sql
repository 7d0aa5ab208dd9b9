SELECT tree_id, generate_subscripts(splits, 1) - 1 AS level, unnest(splits, recursive := true) FROM model_trees
