-- The redundancy filter's decisions on the features of `dataset`.
WITH variances AS (
    SELECT feature, var_pop(value) AS variance FROM {{_feature_cells}} GROUP BY feature
), closest AS (
    SELECT feature_b, max(abs(correlation)) AS max_abs_corr
    FROM {{_pair_correlations}} JOIN variances ON feature_a = feature AND variance > 0.01
    GROUP BY feature_b
)
SELECT feature, variance, max_abs_corr,
       CASE WHEN variance <= 0.01 THEN 'low_variance' WHEN max_abs_corr > 0.9 THEN 'correlated'
           ELSE 'kept' END AS decision
FROM variances LEFT JOIN closest ON feature = feature_b AND variance > 0.01
