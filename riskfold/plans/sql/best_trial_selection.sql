WITH trials AS (
    SELECT DISTINCT run_id, model_type, trial_id, alpha, binarize, var_smoothing, norm,
           CASE WHEN NOT isnan(COLUMNS('recall|f1|roc_auc')) THEN COLUMNS('recall|f1|roc_auc') END
    FROM search_trials
), ordered AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id
        ORDER BY recall DESC NULLS LAST, f1 DESC NULLS LAST, roc_auc DESC NULLS LAST, recall_std NULLS LAST, trial_id
    ) AS place
    FROM trials
)
SELECT * EXCLUDE (place), count(*) OVER variant AS n_trials, count(*) FILTER (recall IS NULL) OVER variant AS n_failed,
       place = 1 AS overall_best
FROM ordered
WINDOW variant AS (PARTITION BY run_id, model_type)
QUALIFY place = min(place) OVER variant AND recall IS NOT NULL
