WITH means AS (
    SELECT run_id, model_name, avg(COLUMNS(['accuracy', 'prec', 'recall', 'f1'])), avg(threshold) AS threshold_mean,
           round(stddev_samp(threshold), 9) AS threshold_std, avg(tn) AS tn_mean, bool_and(model_passed) AS passed
    FROM {{_folds}} JOIN {{sanity_checks}} USING (run_id, model_name, fold)
    GROUP BY run_id, model_name
)
SELECT *, 0.45 * recall + 0.30 * f1 + 0.15 * prec + 0.10 * accuracy AS score,
       (row_number() OVER (PARTITION BY run_id ORDER BY round(score, 9) DESC, model_name))::INT AS place
FROM means
