WITH dataset AS {{common_features}}
SELECT feature, coalesce(abs(nullif(corr(value, label), 'nan')), 0) AS abs_corr,
       abs_corr >= 0.05 OR row_number() OVER (ORDER BY abs_corr DESC, position) = 1 AS selected
FROM {{_feature_cells}}
GROUP BY feature, position
