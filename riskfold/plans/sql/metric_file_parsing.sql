WITH lines AS (
    SELECT file_id, regexp_extract_all(replace(file_text, chr(13) || chr(10), chr(10)), '(?:"[^"]*"|[^"\n])+') AS lines
    FROM metric_files WHERE file_path LIKE '%.csv'
), records AS (
    SELECT file_id, generate_subscripts(lines, 1) AS record_no,
           regexp_extract_all(unnest(lines) || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS cells
    FROM lines
), cells AS (
    SELECT file_id, record_no, position,
           CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END AS text,
           regexp_replace(translate(lower(trim(text)), '- óãçé', '__oace'), '_+', '_', 'g') AS name,
           regexp_replace(regexp_replace(regexp_replace(name, '_mean$', ''), '_media$', ''), '_score$', '') AS stem,
           CASE WHEN stem IN ('accuracy', 'acuracia', 'acurácia') THEN 'accuracy'
                WHEN stem IN ('precision', 'precisao') THEN 'prec'
                WHEN stem IN ('recall', 'revocacao', 'sensibilidade') THEN 'recall'
                WHEN stem = 'f1' THEN 'f1' END AS metric
    FROM (SELECT *, generate_subscripts(cells, 1) AS position, unnest(cells) AS raw FROM records)
), headers AS (
    SELECT file_id, max(position) FILTER (name IN ('metric', 'metrica', 'metricas')) AS name_at,
           max(position) FILTER (name IN ('mean', 'media', 'valor', 'value')) AS value_at,
           min(position) FILTER (text = 'modelo') AS modelo_at
    FROM cells WHERE record_no = 1 GROUP BY file_id
), entries AS (
    SELECT file_id, CASE WHEN n.record_no = 1 THEN 'wide' ELSE 'long' END AS layout, n.metric,
           last(try_cast(v.text AS DOUBLE) ORDER BY v.record_no, v.position) AS value
    FROM headers JOIN cells AS n USING (file_id) JOIN cells AS v USING (file_id)
    WHERE n.metric IS NOT NULL AND isfinite(try_cast(v.text AS DOUBLE)) AND (
        n.record_no = 1 AND v.record_no = 2 AND v.position = n.position
        OR n.record_no > 1 AND v.record_no = n.record_no AND n.position = name_at AND v.position = value_at)
    GROUP BY ALL
), names AS (
    SELECT file_id, nullif(text, '') AS modelo FROM cells JOIN headers USING (file_id)
    WHERE record_no = 2 AND position = modelo_at
)
SELECT file_id, run_id, layout, modelo,
       max(value) FILTER (metric = 'accuracy') AS accuracy, max(value) FILTER (metric = 'prec') AS prec,
       max(value) FILTER (metric = 'recall') AS recall, max(value) FILTER (metric = 'f1') AS f1
FROM entries JOIN metric_files USING (file_id) LEFT JOIN names USING (file_id)
GROUP BY file_id, run_id, layout, modelo HAVING count(*) >= 3
QUALIFY layout = min(layout) OVER (PARTITION BY file_id)
