WITH cells AS (
    SELECT * FROM (UNPIVOT {{minmax_scaling}} ON COLUMNS(* EXCLUDE (row_id, is_training)))
    JOIN (SELECT row_id, label_median AS label FROM {{risk_targets}}) USING (row_id)
), logs AS (
    SELECT name, 1 - 2 * label AS side, sum(value) + 0.16121212121212125 AS s,
           ln(s / sum(s) OVER (PARTITION BY side)) AS w
    FROM cells WHERE is_training GROUP BY name, label
), weights AS (
    SELECT name, side, w / sum(w) OVER (PARTITION BY side) AS weight FROM logs
)
SELECT row_id, label, 1 / (1 + exp(-sum(side * value * weight))) AS score, (score > 0.5)::INT AS predicted
FROM cells JOIN weights USING (name)
GROUP BY row_id, label
