SELECT * FROM {{saved_linear_scoring}} UNION ALL BY NAME SELECT * EXCLUDE (leaf_no) FROM {{saved_tree_scoring}}
