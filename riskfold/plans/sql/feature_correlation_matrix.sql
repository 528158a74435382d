WITH dataset AS {{prepare_median_dataset}}
SELECT *, coalesce(abs(correlation) > 0.9, false) AS too_high FROM {{_pair_correlations}}
