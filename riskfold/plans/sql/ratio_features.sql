WITH records AS (SELECT * FROM course_census)
SELECT row_id, COLUMNS('^(taxa|razao|proporcao|indice)_') FROM {{_with_ratios}}
