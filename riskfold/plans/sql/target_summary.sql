SELECT strategy, count(*) AS n_raw, count(label) AS n_kept, count(*) FILTER (label = 1) AS n_positive,
       avg(label) AS positive_rate, CASE WHEN strategy = 'median_split' THEN median(rate_share) ELSE 20 END AS cutoff
FROM {{risk_targets}}
UNPIVOT INCLUDE NULLS
    (label FOR strategy IN (label_threshold AS threshold_20pct, label_audit AS audit, label_median AS median_split))
GROUP BY strategy
