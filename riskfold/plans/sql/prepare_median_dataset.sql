WITH labelled AS (
    SELECT course_census.*, label_median AS label
    FROM course_census JOIN {{risk_targets}} USING (row_id) WHERE label_median IS NOT NULL
), finite AS (
    SELECT * REPLACE (CASE WHEN isfinite(qt_inscrito_total) THEN qt_inscrito_total END AS qt_inscrito_total)
    FROM labelled
)
SELECT row_id, label, coalesce(COLUMNS('^(co_(regiao|uf|municipio|cine_area)|in_|tp_|qt_(curso|vg|inscrito|ing))'), 0)
FROM finite
