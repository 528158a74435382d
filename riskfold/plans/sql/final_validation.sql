WITH counts AS (
    SELECT run_id, model_name, avg(COLUMNS(['tp', 'fp', 'fn', 'tn'])) FROM {{_folds}} WHERE is_real AND has_counts
    GROUP BY ALL
), recalculated AS (
    SELECT run_id, model_name, COLUMNS('^(accuracy|prec|recall|f1)$') AS '\1_recalc' FROM {{_with_rates}}
), means AS (
    SELECT run_id, model_name, avg(COLUMNS(['accuracy', 'prec', 'recall', 'f1', 'roc_auc', 'pr_auc']))
    FROM {{_folds}} WHERE is_real GROUP BY ALL
)
SELECT *, round(greatest(abs(accuracy_recalc - accuracy), abs(recall_recalc - recall)), 9) AS max_delta,
       coalesce(round(abs(accuracy_recalc - accuracy), 9) < 0.002
                AND round(abs(f1_recalc - f1), 9) < 0.002, false) AS validated,
       (accuracy + prec + recall + f1 + roc_auc) / 5 AS validated_score,
       (row_number() OVER (PARTITION BY run_id ORDER BY round(validated_score, 9) DESC NULLS LAST, model_name))::INT
           AS place
FROM means LEFT JOIN recalculated USING (run_id, model_name)
