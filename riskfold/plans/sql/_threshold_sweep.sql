-- Each fold's calibration rows, decided at every one of the thresholds in `candidates`.
WITH scored AS (
    SELECT struct_insert(g, threshold := threshold) AS g, label, (score >= threshold)::INT AS predicted
    FROM (
        SELECT *, unnest((SELECT list(threshold) FROM candidates)) AS threshold
        FROM {{_predictions}} WHERE split_name = 'calibration' AND isfinite(score)
    )
)
SELECT g.*, * EXCLUDE (g), (tp + fp) / n_rows AS positive_rate,
       2000000 * (tp + fp) > 3 * greatest(1000000 * (tp + fn), n_rows) AS rejected
FROM {{_confusion}}
