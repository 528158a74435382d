WITH scored AS (
    SELECT struct_insert(g, threshold := coalesce(threshold, 0.5), criterion := coalesce(criterion, 'fallback')) AS g,
           label, predicted AS stored, (score >= coalesce(threshold, 0.5))::INT AS predicted
    FROM {{_predictions}} LEFT JOIN {{threshold_tuning}} USING (run_id, model_name, fold)
    WHERE split_name = 'validation' AND isfinite(score)
)
SELECT g.*, * EXCLUDE (g, n_rows)
FROM (FROM {{_confusion}}
      JOIN (SELECT g, count(*) FILTER (predicted != stored) AS n_changed FROM scored GROUP BY g) USING (g))
