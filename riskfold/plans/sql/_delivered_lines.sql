-- Each distinct line with its cells (null if a quote stays open) and its file's header.
WITH decoded AS (
    SELECT DISTINCT file_id, line_no, received_at,
           coalesce(array_to_string([
               chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(raw_line), '..')
           ], ''), '') AS text
    FROM census_lines
), split AS (
    SELECT *, CASE WHEN regexp_full_match(text || ';', '(("([^"]|"")*"|[^";][^;]*|);)*') THEN [
               CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
               FOR cell IN regexp_extract_all(text || ';', '("(?:[^"]|"")*"|[^";][^;]*|);', 1)
           ] END AS cells
    FROM decoded
), headers AS (
    SELECT file_id, [lower(name) FOR name IN coalesce(cells, [])] AS header FROM split WHERE line_no = 1
)
SELECT *,
       ['nu_ano_censo', 'co_ies', 'co_curso', 'co_municipio', 'no_curso', 'tp_organizacao_academica', 'tp_rede',
        'tp_categoria_administrativa', 'tp_grau_academico', 'tp_modalidade_ensino', 'tp_dimensao', 'in_gratuito',
        'co_cine_area_geral', 'qt_ing', 'qt_mat', 'qt_conc', 'qt_sit_desvinculado', 'qt_sit_trancada', 'qt_vg_total',
        'qt_vg_total_ead', 'qt_vg_total_noturno', 'qt_ing_fem', 'qt_ing_18_24', 'qt_inscrito_total', 'qt_mat_financ',
        'qt_ing_fies', 'qt_ing_prounip'] AS required,
       list_sort([name FOR name IN required IF NOT list_contains(header, name)]) AS absent,
       line_no != 1 AND text != '' AS is_data,
       header IS NOT NULL AND len(absent) = 0 AS file_is_usable,
       is_data AND file_is_usable AND coalesce(len(cells) = len(header), false) AS is_loaded
FROM split LEFT JOIN headers USING (file_id)
