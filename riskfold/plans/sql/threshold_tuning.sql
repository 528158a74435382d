WITH sweep AS (
    WITH candidates AS (
        SELECT CASE WHEN i = 80 THEN 0.8::DOUBLE
               ELSE 0.2::DOUBLE + i * ((0.8::DOUBLE - 0.2::DOUBLE) / 80) END AS threshold
        FROM range(81) AS steps(i)
    )
    SELECT *, bool_or(rejected) OVER (PARTITION BY run_id, model_name, fold) AS rejected_extreme
    FROM {{_threshold_sweep}}
), options AS (
    SELECT *, 'youden_j_constrained' AS criterion FROM sweep WHERE NOT rejected
    UNION ALL
    (WITH candidates AS (SELECT 0.5::DOUBLE AS threshold) SELECT *, true, 'fallback' FROM {{_threshold_sweep}})
)
SELECT run_id, model_name, fold, threshold, criterion, f1 AS calibration_f1, positive_rate, rejected_extreme
FROM options
QUALIFY row_number() OVER (
    PARTITION BY run_id, model_name, fold
    ORDER BY criterion = 'fallback', tp * greatest(fp + tn, 1) + tn * greatest(tp + fn, 1) DESC, threshold
) = 1
