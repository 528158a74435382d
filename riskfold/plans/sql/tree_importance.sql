SELECT * EXCLUDE (run_id),
       (row_number() OVER (PARTITION BY tree_id ORDER BY round(importance, 12) DESC, feature))::INT AS place
FROM {{_importances}}
QUALIFY place <= 20
