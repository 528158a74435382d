WITH records AS (
    SELECT * REPLACE (coalesce(qt_mat, 0) AS qt_mat, coalesce(qt_vg_total, 0) AS qt_vg_total,
                      CASE WHEN isfinite(qt_inscrito_total) THEN qt_inscrito_total END AS qt_inscrito_total),
           (5 * (coalesce(qt_sit_desvinculado, 0) + coalesce(qt_sit_trancada, 0)) >= qt_ing)::INT AS label
    FROM course_census WHERE qt_ing > 0
), features AS (
    SELECT unnest(list(DISTINCT nu_ano_censo) OVER ()) AS held_out_year, nu_ano_censo, label,
           COLUMNS('^(tp_[^n]|in_gratuito|co_cine_area|qt_(ing|mat|vg_total|inscrito_total)$)')::DOUBLE,
           COLUMNS('^(taxa|razao|proporcao|indice)')::DOUBLE
    FROM {{_with_ratios}}
), cells AS (
    SELECT *, nu_ano_censo != held_out_year AS is_training
    FROM features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (held_out_year, nu_ano_censo, label))))
), learned AS (
    SELECT held_out_year, feature,
           coalesce(first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL), 0) AS fill_value,
           CASE WHEN regexp_matches(feature, '^(tp|in|co)_')
                THEN list_sort(list_distinct(list(value::BIGINT::VARCHAR) || ['-1', fill_value::BIGINT::VARCHAR]))
           END AS known
    FROM (SELECT held_out_year, feature, value, count(*) AS n FROM cells WHERE is_training GROUP BY ALL)
    GROUP BY held_out_year, feature
), coded AS (
    SELECT held_out_year, feature, fill_value, is_training, label, coalesce(value, fill_value) AS filled,
           CASE WHEN known IS NULL THEN filled
                ELSE coalesce(list_position(known, filled::BIGINT::VARCHAR), list_position(known, '-1')) - 1 END AS x
    FROM cells JOIN learned USING (held_out_year, feature)
), fitted AS (
    SELECT held_out_year, feature, fill_value, avg(x) FILTER (is_training) AS center,
           coalesce(nullif(stddev_pop(x) FILTER (is_training), 0), 1) AS spread,
           coalesce(abs(nullif(corr(x, label) FILTER (is_training), 'nan')), 0) AS abs_corr,
           avg(x) FILTER (NOT is_training) AS held_out_average
    FROM coded GROUP BY held_out_year, feature, fill_value
)
SELECT * EXCLUDE (held_out_average),
       abs_corr >= 0.05 OR abs_corr = max(abs_corr) OVER (PARTITION BY held_out_year) AS selected,
       (held_out_average - center) / spread AS held_out_mean
FROM fitted
