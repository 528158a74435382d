WITH texts AS (
    SELECT row_id, is_training, coalesce(COLUMNS('^(tp_[^n]|in_gratuito|co_cine_area)')::VARCHAR, '-1')
    FROM course_census JOIN {{_training_flags}} USING (row_id)
), cells AS (
    UNPIVOT texts ON COLUMNS(* EXCLUDE (row_id, is_training))
), vocabularies AS MATERIALIZED (
    SELECT name, list_sort(list_distinct(coalesce(list(DISTINCT value) FILTER (is_training), []) || ['-1'])) AS known
    FROM cells GROUP BY name
), codes AS (
    SELECT row_id, name, coalesce(list_position(known, value), list_position(known, '-1')) - 1 AS code,
           (count(*) FILTER (NOT list_contains(known, value)) OVER (PARTITION BY row_id))::INT AS n_unseen
    FROM cells JOIN vocabularies USING (name)
)
SELECT * EXCLUDE (n_unseen), n_unseen
FROM codes PIVOT (first(code) FOR name IN (
    tp_organizacao_academica, tp_rede, tp_categoria_administrativa, tp_grau_academico, tp_modalidade_ensino,
    tp_dimensao, in_gratuito, co_cine_area_geral
))
