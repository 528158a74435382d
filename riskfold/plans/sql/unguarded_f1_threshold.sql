WITH candidates AS (
    SELECT CASE WHEN i = 99 THEN 0.99::DOUBLE
           ELSE 0.01::DOUBLE + i * ((0.99::DOUBLE - 0.01::DOUBLE) / 99) END AS threshold
    FROM range(100) AS steps(i)
)
SELECT run_id, model_name, fold, threshold, f1, prec, recall, positive_rate, (tp + fn) / n_rows AS prevalence,
       rejected AS breaks_guard
FROM {{_threshold_sweep}}
QUALIFY row_number() OVER (PARTITION BY run_id, model_name, fold ORDER BY f1 DESC, threshold) = 1
