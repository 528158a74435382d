WITH records AS {{_labelled_census}}, features AS (
    SELECT label, coalesce(COLUMNS('^(qt_(ing|mat|vg_total|inscrito_total)$|taxa|razao|proporcao|indice)'), 0)::DOUBLE
    FROM {{_with_ratios}}
)
SELECT label, feature, count(*) AS n_rows, avg(value) AS mean_value, var_pop(value) AS variance,
       min(value) AS min_value, max(value) AS max_value
FROM features UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (label))))
GROUP BY label, feature
