SELECT run_id, model_name, fold, n_positive / n_rows AS prevalence,
       2 * n_positive / (n_rows + n_positive) AS always_positive_f1,
       greatest(prevalence, 1 - prevalence) AS majority_accuracy,
       (accuracy + z ** 2 / (2 * n_rows) - z * sqrt(accuracy * (1 - accuracy) / n_rows + (z / (2 * n_rows)) ** 2))
           / (1 + z ** 2 / n_rows) AS accuracy_bound,
       accuracy_bound > majority_accuracy AS beats_guessing
FROM (SELECT *, 1.6448536269514722::DOUBLE AS z FROM {{_folds}})
WHERE is_real
