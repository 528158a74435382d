SELECT run_id, model_name, metric, avg(value) AS mean_value,
       (rank() OVER (PARTITION BY run_id, metric ORDER BY round(mean_value, 9) DESC))::INT AS place,
       row_number() OVER (PARTITION BY run_id, metric ORDER BY round(mean_value, 9) DESC, model_name) = 1 AS best
FROM {{_folds}} UNPIVOT (value FOR metric IN (accuracy, prec, recall, f1))
WHERE is_real
GROUP BY run_id, model_name, metric
