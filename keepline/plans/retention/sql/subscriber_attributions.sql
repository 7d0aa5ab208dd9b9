-- The Shapley formula spelled out. A set of features is the bit mask of the splits on them.
WITH players AS (
  SELECT tree_id, feature, sum(1 << level)::BIGINT AS mask, count(*) OVER (PARTITION BY tree_id) AS team
  FROM {{tree_splits}}
  GROUP BY tree_id, feature
), leaves AS (
  SELECT tree_id, generate_subscripts(leaf_values, 1) - 1 AS leaf, unnest(leaf_values) AS value,
         unnest(leaf_weights) AS weight
  FROM model_trees
), coalitions AS (
  SELECT tree_id, leaf AS known, count(*) FILTER (leaf & mask > 0) AS size
  FROM leaves JOIN players USING (tree_id)
  GROUP BY tree_id, leaf
  HAVING bool_and((leaf & mask) IN (0, mask))
), branches AS (
  SELECT tree_id, leaf, value, level,
         sum(weight) OVER (PARTITION BY tree_id, level, leaf % (2 << level))
           / sum(weight) OVER (PARTITION BY tree_id, level, leaf % (1 << level)) AS share
  FROM leaves JOIN {{tree_splits}} USING (tree_id)
), paths AS (
  SELECT tree_id, known, size, leaf, value * product(if((known >> level) & 1 = 1, 1, share)) AS part
  FROM coalitions JOIN branches USING (tree_id)
  GROUP BY tree_id, known, size, leaf, value
), worths AS (
  SELECT *, sum(part) OVER (PARTITION BY tree_id, known, leaf & known) AS worth FROM paths
), contributions AS (
  SELECT players.tree_id, feature, absent.leaf,
         sum((present.worth - absent.worth) * gamma(absent.size + 1) * gamma(team - absent.size) / gamma(team + 1))
           AS contribution
  FROM players
       JOIN worths absent ON absent.tree_id = players.tree_id AND absent.known & mask = 0
       JOIN worths present ON present.tree_id = players.tree_id AND present.leaf = absent.leaf
                          AND present.known = absent.known | mask
  GROUP BY ALL
)
SELECT subscriber_id, feature, sum(contribution) AS shap_value
FROM {{reached_leaves}} JOIN contributions USING (tree_id, leaf)
GROUP BY subscriber_id, feature
UNION ALL
SELECT subscriber_id, feature, 0
FROM {{subscriber_features}} SEMI JOIN model_features USING (feature) ANTI JOIN players USING (feature)
