WITH cells AS (
    SELECT * FROM (SELECT label, COLUMNS(* EXCLUDE (row_id, label))::VARCHAR FROM {{_labelled_census}})
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (label))))
)
SELECT column_name,
       CASE WHEN column_name IN ('nu_ano_censo', 'co_ies', 'co_curso', 'sg_uf', 'co_cine_rotulo')
                 OR starts_with(column_name, 'no_') THEN 'identificadores'
            WHEN starts_with(column_name, 'qt_sit') THEN 'origem_do_alvo'
            WHEN regexp_matches(column_name, '^qt_(mat|conc)') THEN 'prefixos_matricula_conclusao' END AS removal_group,
       removal_group IS NULL AS kept_strict,
       coalesce(removal_group = 'prefixos_matricula_conclusao', true) AS kept_lenient,
       count(text) AS n_present,
       CASE WHEN NOT regexp_matches(column_name, '^(no_|sg_|co_cine_rotulo)')
            THEN nullif(corr(try_cast(text AS DOUBLE), label), 'nan') END AS label_corr
FROM cells
GROUP BY column_name
