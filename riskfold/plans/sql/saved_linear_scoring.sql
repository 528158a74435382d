WITH inputs AS (
    SELECT *, CASE WHEN len(vocabulary) = 0 THEN value
                   ELSE coalesce(list_position(vocabulary, text), list_position(vocabulary, '-1')) - 1 END AS x
    FROM {{_raw_feature_values}} JOIN model_terms USING (feature) JOIN saved_models USING (model_id)
    WHERE kind = 'linear'
)
SELECT model_id, row_id,
       1 / (1 + exp(-intercept - sum(weight * (x - center) / coalesce(nullif(spread, 0), 1) ORDER BY feature)))
           AS score,
       (score >= threshold)::INT AS predicted
FROM inputs
GROUP BY model_id, row_id, intercept, threshold
