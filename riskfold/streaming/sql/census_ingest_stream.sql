WITH current AS (
    SELECT *, CASE WHEN qt_ing > 0 THEN 5 * (qt_sit_desvinculado + qt_sit_trancada) >= qt_ing END AS at_risk
    FROM {{_delivered_records}}
    WHERE nu_ano_censo IS NOT NULL AND co_ies IS NOT NULL AND co_curso IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY nu_ano_censo, co_curso, co_municipio ORDER BY received_at DESC, file_id DESC, line_no DESC
    ) = 1
)
SELECT nu_ano_censo, co_ies, count(*) AS n_records, count(at_risk) AS n_labelled,
       count(*) FILTER (at_risk) AS n_high_risk, sum(coalesce(qt_ing, 0))::BIGINT AS entrants
FROM current
GROUP BY nu_ano_censo, co_ies
