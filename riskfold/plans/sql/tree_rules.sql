SELECT tree_id, node_no, features, comparisons, split_values,
       coalesce(left_no != -1 AND right_no != -1, false) AS truncated,
       n_rows / root_rows AS support, weight_1 / (weight_0 + weight_1) AS score, (weight_1 > weight_0)::INT AS predicted
FROM {{_tree_paths}}
WHERE depth = 5 OR depth < 5 AND NOT truncated
