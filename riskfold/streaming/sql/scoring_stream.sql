SELECT row_id, nu_ano_censo, co_ies, co_curso, sum(predicted)::INT AS n_models_flagging, max(score) AS max_score
FROM {{_service_scores}} JOIN course_census USING (row_id)
GROUP BY row_id, nu_ano_censo, co_ies, co_curso
HAVING n_models_flagging > 0
