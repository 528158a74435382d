WITH rates AS (
    SELECT *,
           CASE WHEN qt_ing > 0 THEN (qt_sit_desvinculado + qt_sit_trancada) / qt_ing * 100 END AS rate_pct,
           CASE WHEN qt_ing >= 10 AND qt_mat > 0 AND qt_mat + qt_sit_desvinculado > 0
                THEN qt_sit_desvinculado / (qt_mat + qt_sit_desvinculado) END AS rate_share
    FROM course_census
)
SELECT row_id, rate_pct, rate_share, (rate_pct >= 20)::INT AS label_threshold,
       CASE WHEN qt_ing > 0
            THEN (5 * (coalesce(qt_sit_desvinculado, 0) + coalesce(qt_sit_trancada, 0)) >= qt_ing)::INT END
                AS label_audit,
       (rate_share >= (SELECT median(rate_share) FROM rates))::INT AS label_median
FROM rates
