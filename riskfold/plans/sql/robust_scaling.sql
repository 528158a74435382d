-- The one expression stands for each feature in turn.
SELECT row_id, is_training,
       (COLUMNS(* EXCLUDE (row_id, label, is_training))
           - quantile_cont(COLUMNS(* EXCLUDE (row_id, label, is_training)), 0.5) FILTER (is_training) OVER ())
       / coalesce(nullif(
           quantile_cont(COLUMNS(* EXCLUDE (row_id, label, is_training)), 0.75) FILTER (is_training) OVER ()
           - quantile_cont(COLUMNS(* EXCLUDE (row_id, label, is_training)), 0.25) FILTER (is_training) OVER (),
           0), 1)
FROM (FROM {{common_features}} JOIN {{_training_flags}} USING (row_id))
