WITH kept AS {{_kept_cells}}, classes AS (
    SELECT feature, 2 * label - 1 AS side, count(*) AS n, avg(value) AS mean, var_pop(value) AS variance
    FROM kept WHERE is_training GROUP BY ALL
), smoothed AS (
    -- Standardising changes no density ratio; it only sets the unit of the smoothing.
    SELECT * REPLACE (variance + 1e-9 * unit AS variance)
    FROM classes JOIN (SELECT feature, var_pop(value) AS unit FROM kept WHERE is_training GROUP BY ALL) USING (feature)
)
SELECT row_id, label,
       2 * avg(side * ln(n)) - sum(side * (ln(variance) + (value - mean) ^ 2 / variance)) / 2 AS log_odds,
       (log_odds > 0)::INT AS predicted
FROM kept JOIN smoothed USING (feature)
GROUP BY row_id, label
