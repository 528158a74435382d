WITH kept AS (
    SELECT row_id, label, COLUMNS('^(co_(regiao|uf|municipio|cine_area)|in_|tp_|qt_(curso|vg|inscrito|ing|mat|conc))')
    FROM {{_labelled_census}}
), modes AS (
    SELECT name, value FROM (UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM kept) ON COLUMNS(*))
    GROUP BY name, value
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) = 1
), with_modes AS (
    SELECT *, (SELECT map(list(name), list(value)) FROM modes) AS mode_of FROM kept
)
SELECT row_id, label,
       coalesce(COLUMNS('^.._'), cast_to_type(mode_of[alias(COLUMNS('^.._'))], COLUMNS('^.._')), 0)
FROM with_modes
