-- One row per census record and feature that a saved model may use, with the feature's text and value.
WITH records AS (SELECT * FROM course_census)
SELECT *, CASE WHEN isfinite(text::DOUBLE) THEN text::DOUBLE ELSE 0 END AS value
FROM (SELECT row_id, COLUMNS('^(tp|in|co_cine_area|qt|taxa|razao|proporcao|indice)_')::VARCHAR FROM {{_with_ratios}})
UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE (row_id))))
