WITH scored AS (
    SELECT struct_pack(run_id, model_name) AS g, label, score FROM {{_predictions}} WHERE split_name = 'validation'
), points AS (
    SELECT *, all_positives / (all_positives + all_negatives) AS prevalence FROM {{_curve_points}}
    WHERE all_positives > 0
)
SELECT g.*, point_no, score AS threshold, tp / (tp + fp) AS prec, tp / all_positives AS recall, prevalence FROM points
UNION ALL
SELECT g.*, 0, NULL, 1, 0, prevalence FROM points WHERE point_no = 1
