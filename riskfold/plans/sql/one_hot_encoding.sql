WITH cells AS (
    SELECT row_id, is_training, unnest(range(8)) AS position,
           unnest([tp_organizacao_academica, tp_rede, tp_categoria_administrativa, tp_grau_academico,
                   tp_modalidade_ensino, tp_dimensao, in_gratuito, co_cine_area_geral]) AS value
    FROM course_census JOIN {{_training_flags}} USING (row_id)
), slots AS (
    SELECT position, value, (row_number() OVER (ORDER BY position, value) - 1)::INT AS slot,
           row_number() OVER (PARTITION BY position ORDER BY count(*) DESC, value) = 1 AS is_mode
    FROM cells WHERE is_training AND value IS NOT NULL
    GROUP BY position, value
)
SELECT row_id, (SELECT count(*)::INT FROM slots) AS n_slots,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots
FROM cells LEFT JOIN slots
    ON cells.position = slots.position AND (cells.value = slots.value OR cells.value IS NULL AND is_mode)
GROUP BY row_id
