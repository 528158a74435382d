WITH scored AS (
    SELECT struct_pack(run_id, model_name) AS g, label, score FROM {{_predictions}} WHERE split_name = 'validation'
), corners AS (
    SELECT * FROM {{_curve_points}} WHERE all_positives > 0 AND all_negatives > 0
    WINDOW onward AS (PARTITION BY g ORDER BY point_no)
    QUALIFY point_no = 1 OR positives IS DISTINCT FROM lead(positives) OVER onward
                         OR negatives IS DISTINCT FROM lead(negatives) OVER onward
)
SELECT g.*, row_number() OVER (PARTITION BY g ORDER BY score DESC) AS point_no, score AS threshold, tp, fp,
       tp / all_positives AS tpr, fp / all_negatives AS fpr
FROM corners
UNION ALL
SELECT g.*, 0, NULL, 0, 0, 0, 0 FROM corners WHERE point_no = 1
