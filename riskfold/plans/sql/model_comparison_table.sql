SELECT run_id, model_name, count(*) AS n_folds,
       avg(f.accuracy) AS accuracy, round(stddev_pop(f.accuracy), 9) AS accuracy_std,
       avg(f.prec) AS prec, round(stddev_pop(f.prec), 9) AS prec_std,
       avg(f.recall) AS recall, round(stddev_pop(f.recall), 9) AS recall_std,
       avg(f.f1) AS f1, round(stddev_pop(f.f1), 9) AS f1_std,
       avg(f.roc_auc) AS roc_auc, round(stddev_pop(f.roc_auc), 9) AS roc_auc_std,
       avg(f.pr_auc) AS pr_auc, round(stddev_pop(f.pr_auc), 9) AS pr_auc_std,
       count(f.roc_auc) AS n_roc_auc, count(f.pr_auc) AS n_pr_auc
FROM {{_folds}} AS f
GROUP BY run_id, model_name
