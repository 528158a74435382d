WITH quartiles AS (
    SELECT run_id, model_name, metric, value, quantile_cont(value, 0.25) OVER box AS q1,
           quantile_cont(value, 0.5) OVER box AS q2, quantile_cont(value, 0.75) OVER box AS q3,
           greatest(q1 - value, value - q3) > 1.5 * (q3 - q1) + 1e-9 AS is_outlier
    FROM {{_folds}} UNPIVOT (value FOR metric IN (accuracy, prec, recall, f1, roc_auc, pr_auc, threshold))
    WINDOW box AS (PARTITION BY run_id, model_name, metric)
)
SELECT run_id, model_name, metric, count(*) AS n_values, avg(value) AS mean_value, q1, q2, q3,
       least(min(value) FILTER (NOT is_outlier), q1) AS whisker_low,
       greatest(max(value) FILTER (NOT is_outlier), q3) AS whisker_high, count(*) FILTER (is_outlier) AS n_outliers
FROM quartiles
GROUP BY run_id, model_name, metric, q1, q2, q3
