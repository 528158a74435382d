-- A node whose split is incomplete ends the path.
WITH RECURSIVE feature_values AS MATERIALIZED {{_raw_feature_values}}, walk AS (
    SELECT model_id, unnest((SELECT list(row_id) FROM course_census)) AS row_id, 0 AS node_no, 0 AS depth
    FROM saved_models WHERE kind = 'tree'
    UNION ALL
    SELECT model_id, row_id, CASE WHEN value <= split_value THEN left_no ELSE right_no END, depth + 1
    FROM walk JOIN model_nodes USING (model_id, node_no) JOIN feature_values USING (row_id, feature)
    WHERE left_no != -1 AND right_no != -1 AND split_value IS NOT NULL
)
SELECT model_id, row_id, node_no AS leaf_no, weight_1 / (weight_0 + weight_1) AS score,
       (score >= threshold)::INT AS predicted
FROM (SELECT model_id, row_id, arg_max(node_no, depth) AS node_no FROM walk GROUP BY ALL)
JOIN model_nodes USING (model_id, node_no) JOIN saved_models USING (model_id)
