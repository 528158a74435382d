SELECT model_id, nu_ano_censo, co_ies,
       (row_number() OVER (PARTITION BY model_id, nu_ano_censo, co_ies
                           ORDER BY round(avg(score), 9) DESC, co_curso))::INT AS place,
       co_curso, count(*) AS n_records, count(*) FILTER (predicted = 1) AS n_flagged, avg(score) AS mean_score
FROM {{saved_linear_scoring}} JOIN course_census USING (row_id)
GROUP BY model_id, nu_ano_censo, co_ies, co_curso
QUALIFY place <= 10
