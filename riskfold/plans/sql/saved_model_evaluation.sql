WITH scored AS (
    SELECT struct_pack(model_id, nu_ano_censo) AS g, label, predicted, score
    FROM {{_service_scores}} JOIN {{_labelled_census}} USING (row_id)
)
SELECT g.*, * EXCLUDE (g, n_rows, pr_trapezoid) FROM (FROM {{_confusion}} LEFT JOIN {{_areas}} USING (g))
