WITH importances AS {{_importances}}, filled AS (
    SELECT trees.run_id, used.feature, coalesce(importance, 0) AS importance
    FROM (SELECT DISTINCT run_id, tree_id FROM tree_nodes) AS trees
    JOIN (SELECT DISTINCT run_id, feature FROM importances) AS used USING (run_id)
    LEFT JOIN importances ON importances.tree_id = trees.tree_id
        AND importances.feature IS NOT DISTINCT FROM used.feature
)
SELECT run_id, feature, count(*)::INT AS n_trees, (count(*) FILTER (importance > 0))::INT AS n_trees_using,
       avg(importance) AS importance_mean, stddev_pop(importance) AS importance_std
FROM filled
GROUP BY run_id, feature
