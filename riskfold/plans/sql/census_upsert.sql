WITH versions AS (
    SELECT nu_ano_censo::BIGINT AS nu_ano_censo, co_curso, coalesce(co_municipio, -1)::BIGINT AS co_municipio, co_ies,
           qt_ing, qt_mat, qt_sit_desvinculado, qt_sit_trancada, row_id
    FROM course_census
    UNION ALL BY NAME
    SELECT * REPLACE (coalesce(co_municipio, -1) AS co_municipio)
    FROM {{_delivered_records}} WHERE nu_ano_censo IS NOT NULL AND co_curso IS NOT NULL
)
SELECT nu_ano_censo, co_curso, co_municipio,
       CASE WHEN count(row_id) OVER record = 0 THEN 'inserted'
            WHEN count(file_id) OVER record = 0 THEN 'kept' ELSE 'updated' END AS outcome,
       co_ies, qt_ing, qt_mat, qt_sit_desvinculado, qt_sit_trancada,
       CASE WHEN qt_ing > 0 THEN (5 * (qt_sit_desvinculado + qt_sit_trancada) >= qt_ing)::INT END AS label
FROM versions
WINDOW record AS (PARTITION BY nu_ano_censo, co_curso, co_municipio)
QUALIFY row_number() OVER (record ORDER BY received_at DESC NULLS LAST, file_id DESC, line_no DESC, row_id DESC) = 1
