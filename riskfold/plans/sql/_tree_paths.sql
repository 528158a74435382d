-- Every node that its root reaches, with the conditions on the way. A node that lacks a child counts as a leaf.
WITH RECURSIVE paths AS (
    SELECT *, n_rows AS root_rows, []::VARCHAR[] AS features, []::VARCHAR[] AS comparisons, []::DOUBLE[] AS split_values
    FROM tree_nodes WHERE node_no = 0
    UNION ALL
    SELECT child.*, root_rows, features || [paths.feature],
           comparisons || [CASE WHEN child.node_no = paths.left_no THEN '<=' ELSE '>' END],
           split_values || [paths.split_value]
    FROM paths JOIN tree_nodes AS child
        ON child.tree_id = paths.tree_id AND child.node_no IN (paths.left_no, paths.right_no)
    WHERE paths.left_no != -1 AND paths.right_no != -1
)
SELECT *, len(features)::INT AS depth FROM paths
