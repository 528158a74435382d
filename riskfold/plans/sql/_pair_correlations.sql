WITH cells AS {{_feature_cells}}
SELECT a.feature AS feature_a, b.feature AS feature_b, nullif(corr(a.value, b.value), 'nan') AS correlation
FROM cells AS a JOIN cells AS b ON a.row_id = b.row_id AND a.position < b.position
GROUP BY ALL
