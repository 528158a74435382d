SELECT DISTINCT * REPLACE (CASE WHEN NOT isnan(roc_auc) THEN roc_auc END AS roc_auc,
                           CASE WHEN NOT isnan(pr_auc) THEN pr_auc END AS pr_auc),
       threshold_criterion != 'trivial' AS is_real, tp + fp + fn + tn IS NOT NULL AS has_counts
FROM fold_results
