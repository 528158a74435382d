-- The records that have a 20% label, with null for applicants that are not finite.
SELECT * REPLACE (CASE WHEN isfinite(qt_inscrito_total) THEN qt_inscrito_total END AS qt_inscrito_total),
       (5 * (qt_sit_desvinculado + qt_sit_trancada) >= qt_ing)::INT AS label
FROM course_census
WHERE qt_ing > 0 AND qt_sit_desvinculado IS NOT NULL AND qt_sit_trancada IS NOT NULL
