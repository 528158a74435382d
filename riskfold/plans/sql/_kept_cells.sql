-- All rows' cells of the Naive Bayes features that the redundancy filter keeps on the earlier years.
WITH flags AS {{_training_flags}}, prepared AS {{prepare_median_dataset}}
SELECT *
FROM (WITH dataset AS (FROM prepared) FROM {{_feature_cells}}) JOIN flags USING (row_id)
WHERE feature IN (
    WITH dataset AS (FROM prepared WHERE row_id IN (SELECT row_id FROM flags WHERE is_training))
    SELECT feature FROM {{_redundancy}} WHERE decision = 'kept'
)
