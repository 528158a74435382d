WITH best AS (
    SELECT run_id, fold, f1, tree_id
    FROM {{_folds}} JOIN (SELECT DISTINCT run_id, fold, tree_id FROM tree_nodes) USING (run_id, fold)
    WHERE model_name = 'Árvore de Decisão'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, fold) = 1
)
SELECT run_id, feature, fold, f1, tree_id, importance, place FROM best JOIN {{tree_importance}} USING (tree_id)
