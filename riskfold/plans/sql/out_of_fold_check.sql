WITH marked AS (
    SELECT *, split_name = 'validation' AS validates,
           count(DISTINCT row_id) OVER (PARTITION BY run_id) AS n_records,
           count(*) FILTER (validates) OVER (PARTITION BY run_id, model_name, row_id) > 1 AS repeated,
           count(DISTINCT split_name) OVER (PARTITION BY g, row_id) = 2 AS leaked
    FROM {{_predictions}}
)
SELECT run_id, model_name, count(DISTINCT fold) FILTER (validates) AS n_folds,
       count(DISTINCT row_id) FILTER (validates) AS n_validated, count(DISTINCT row_id) FILTER (repeated) AS n_repeated,
       n_records - n_validated AS n_missing, count(DISTINCT (fold, row_id)) FILTER (leaked) AS n_leaked,
       n_repeated = 0 AND n_missing = 0 AND n_leaked = 0 AS clean
FROM marked
GROUP BY run_id, model_name, n_records
