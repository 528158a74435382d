WITH scored AS (
    SELECT struct_pack(model_name, co_ies) AS g, label, predicted, score
    FROM {{_predictions}} JOIN course_census USING (row_id) WHERE split_name = 'validation'
)
SELECT g.*, * EXCLUDE (g, pr_auc, pr_trapezoid) FROM (FROM {{_confusion}} LEFT JOIN {{_areas}} USING (g))
