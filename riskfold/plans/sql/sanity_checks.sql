WITH flagged AS (
    SELECT *, abs(accuracy - prec) < 0.02 AND recall > 0.98 AS flags_everything,
           CASE WHEN NOT is_real THEN 'baseline_trivial' ELSE concat_ws(';',
               CASE WHEN tp + tn IS NOT NULL AND (tp < 0 OR tp > n_positive OR tn < 0 OR tn > n_rows - n_positive
                         OR abs((tp + tn) / n_rows - accuracy) >= 0.02) THEN 'matriz_de_confusao_implausivel' END,
               CASE WHEN flags_everything OR recall >= 0.995 THEN 'comportamento_degenerado_tipo_sempre_positivo' END,
               CASE WHEN threshold <= 0.201 OR threshold >= 0.799 THEN 'threshold_no_extremo_da_busca' END,
               CASE WHEN flags_everything THEN 'padrao_acc_igual_prec_recall_unidade' END,
               CASE WHEN roc_auc < 0.78 AND recall > 0.95 THEN 'auc_mediano_com_metricas_threshold_infladas' END
           ) END AS flags
    FROM {{_folds}}
)
SELECT run_id, model_name, fold, flags, flags = '' AS passed,
       bool_and(passed) OVER (PARTITION BY run_id, model_name) AS model_passed,
       coalesce(roc_auc >= 0.75, false) AS auc_supports
FROM flagged
