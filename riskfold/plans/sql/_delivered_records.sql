WITH picked AS (
    SELECT *, [cells[list_position(header, name)] FOR name IN required] AS texts
    FROM {{_delivered_lines}} WHERE is_loaded
), typed AS (
    SELECT *, [try_cast(regexp_extract(cell, '^ *(-?[0-9]{1,18})(\.0)? *$', 1) AS BIGINT) FOR cell IN texts] AS n
    FROM picked
)
SELECT file_id, line_no, received_at, n[1] AS nu_ano_censo, n[2] AS co_ies, n[3] AS co_curso, n[4] AS co_municipio,
       nullif(texts[5], '') AS no_curso, n[6] AS tp_organizacao_academica, n[7] AS tp_rede,
       n[8] AS tp_categoria_administrativa, n[9] AS tp_grau_academico, n[10] AS tp_modalidade_ensino,
       n[11] AS tp_dimensao, n[12] AS in_gratuito, n[13] AS co_cine_area_geral, n[14] AS qt_ing, n[15] AS qt_mat,
       n[16] AS qt_conc, n[17] AS qt_sit_desvinculado, n[18] AS qt_sit_trancada, n[19] AS qt_vg_total,
       n[20] AS qt_vg_total_ead, n[21] AS qt_vg_total_noturno, n[22] AS qt_ing_fem, n[23] AS qt_ing_18_24,
       n[24] AS qt_inscrito_total, n[25] AS qt_mat_financ, n[26] AS qt_ing_fies, n[27] AS qt_ing_prounip
FROM typed
