-- The one expression stands for each feature in turn.
SELECT row_id, is_training,
       (COLUMNS(* EXCLUDE (row_id, label, is_training))
           - avg(COLUMNS(* EXCLUDE (row_id, label, is_training))) FILTER (is_training) OVER ())
       / coalesce(nullif(
           stddev_pop(COLUMNS(* EXCLUDE (row_id, label, is_training))) FILTER (is_training) OVER (),
           0), 1)
FROM (FROM {{common_features}} JOIN {{_training_flags}} USING (row_id))
