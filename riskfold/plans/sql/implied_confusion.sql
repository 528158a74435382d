SELECT run_id, model_name, fold, round_even(recall * n_positive, 0)::BIGINT AS implied_tp,
       CASE WHEN prec = 0 THEN 0
            ELSE least(greatest(round_even(implied_tp * (1 / prec - 1), 0), 0), n_rows - n_positive)
       END::BIGINT AS implied_fp,
       n_positive - implied_tp AS implied_fn, n_rows - n_positive - implied_fp AS implied_tn,
       (implied_tp + implied_tn) / n_rows AS implied_accuracy
FROM {{_folds}}
WHERE NOT has_counts
