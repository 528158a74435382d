WITH scored AS (FROM {{_predictions}} WHERE split_name = 'validation')
SELECT g.*, * EXCLUDE (g),
       CASE WHEN n_scored = 0 THEN 'no_score' WHEN roc_auc IS NULL THEN 'one_class' END AS unavailable
FROM (FROM (SELECT g, count(*) FILTER (isfinite(score)) AS n_scored FROM scored GROUP BY g)
    LEFT JOIN {{_areas}} USING (g))
