WITH kept AS {{_kept_cells}}, classes AS (
    SELECT feature, 2 * label - 1 AS side, count(*) AS n, (count(*) FILTER (value > 0) + 1) / (count(*) + 2) AS p
    FROM kept WHERE is_training GROUP BY ALL
)
SELECT row_id, label,
       2 * avg(side * ln(n)) + sum(side * ln(CASE WHEN value > 0 THEN p ELSE 1 - p END)) AS log_odds,
       (log_odds > 0)::INT AS predicted
FROM kept JOIN classes USING (feature)
GROUP BY row_id, label
