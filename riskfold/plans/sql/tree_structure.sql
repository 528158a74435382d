SELECT tree_id, run_id, fold, count(*)::INT AS n_nodes, (count(*) FILTER (left_no = -1))::INT AS n_leaves, depth,
       (count(DISTINCT feature) FILTER (left_no != -1))::INT AS n_features,
       avg(impurity) FILTER (left_no = -1) AS mean_leaf_impurity
FROM tree_nodes JOIN (SELECT tree_id, max(depth) AS depth FROM {{_tree_paths}} GROUP BY tree_id) USING (tree_id)
GROUP BY tree_id, run_id, fold, depth
