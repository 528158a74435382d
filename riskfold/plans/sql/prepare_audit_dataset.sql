WITH records AS (SELECT * FROM {{_delivered_records}} WHERE qt_ing > 0)
SELECT file_id, line_no,
       (5 * (coalesce(qt_sit_desvinculado, 0) + coalesce(qt_sit_trancada, 0)) >= qt_ing)::INT AS label,
       COLUMNS('^(tp_|in_|co_cine)'), qt_ing, coalesce(qt_mat, 0) AS qt_mat, coalesce(qt_vg_total, 0) AS qt_vg_total,
       qt_inscrito_total, COLUMNS('^(taxa|razao|proporcao|indice)_')
FROM {{_with_ratios}}
