-- The curve areas of each group `g` of `scored` that has finite scores of both labels.
SELECT g, sum(positives * (all_negatives - fp + negatives / 2) / all_positives / all_negatives) AS roc_auc,
       sum(positives / all_positives * prec) AS pr_auc,
       sum(positives / all_positives * (prec + previous) / 2) AS pr_trapezoid
FROM (SELECT *, tp / (tp + fp) AS prec, lag(prec, 1, 1) OVER (PARTITION BY g ORDER BY point_no) AS previous
    FROM {{_curve_points}})
WHERE all_positives > 0 AND all_negatives > 0
GROUP BY g
