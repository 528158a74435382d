WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT COLUMNS('^(nu_|co_(regiao|uf|municipio|cine_area)|in_|tp_|qt_)')::DOUBLE FROM course_census)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
       coalesce(sum(n) FILTER (NOT isfinite(value)), 0)::BIGINT AS n_nonfinite,
       coalesce(sum(n) FILTER (isfinite(value)), 0)::BIGINT AS n_valid,
       count(*) FILTER (isfinite(value)) AS n_distinct,
       coalesce(first(value ORDER BY n DESC, value) FILTER (isfinite(value)), 0) AS mode_value,
       coalesce(max(n) FILTER (isfinite(value)), 0) AS mode_count
FROM counts
GROUP BY column_name
