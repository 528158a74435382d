WITH records AS (SELECT * EXCLUDE (in_capital, tp_nivel_academico) FROM {{prepare_threshold_dataset}})
SELECT row_id, label,
       list_position(
           list_sort(list_distinct(list(DISTINCT COLUMNS('^(tp_|in_|co_cine)')::VARCHAR) OVER () || ['-1'])),
           COLUMNS('^(tp_|in_|co_cine)')::VARCHAR
       ) - 1,
       COLUMNS(['qt_ing', 'qt_mat'])::DOUBLE, COLUMNS(['qt_vg_total', 'qt_inscrito_total'])::DOUBLE,
       COLUMNS('^(taxa|razao|proporcao|indice)_')
FROM {{_with_ratios}}
