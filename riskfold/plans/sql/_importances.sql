WITH nodes AS (
    SELECT *, impurity * (weight_0 + weight_1) AS mass FROM tree_nodes
), splits AS (
    SELECT parent.*, parent.mass - low.mass - high.mass AS decrease
    FROM nodes AS parent
    LEFT JOIN nodes AS low ON low.tree_id = parent.tree_id AND low.node_no = parent.left_no
    LEFT JOIN nodes AS high ON high.tree_id = parent.tree_id AND high.node_no = parent.right_no
    WHERE parent.left_no != -1
), features AS (
    SELECT run_id, tree_id, feature, sum(decrease) FILTER (decrease >= 0.000001) AS gained, count(*)::INT AS n_splits
    FROM splits GROUP BY ALL
)
SELECT run_id, tree_id, feature, gained / sum(gained) OVER (PARTITION BY tree_id) AS importance, n_splits
FROM features WHERE gained > 0
