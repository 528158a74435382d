-- The confusion counts and rates of each group `g` of `scored`.
WITH counts AS (
    SELECT g, count(*) AS n_rows,
           count(*) FILTER (label = 1 AND predicted = 1) AS tp, count(*) FILTER (label = 0 AND predicted = 1) AS fp,
           count(*) FILTER (label = 1 AND predicted = 0) AS fn, count(*) FILTER (label = 0 AND predicted = 0) AS tn
    FROM scored GROUP BY g
)
SELECT * FROM {{_with_rates}}
