-- The one expression stands for each feature in turn.
SELECT row_id, is_training,
       (COLUMNS(* EXCLUDE (row_id, label, is_training))
           - min(COLUMNS(* EXCLUDE (row_id, label, is_training))) FILTER (is_training) OVER ())
       / coalesce(nullif(
           max(COLUMNS(* EXCLUDE (row_id, label, is_training))) FILTER (is_training) OVER ()
           - min(COLUMNS(* EXCLUDE (row_id, label, is_training))) FILTER (is_training) OVER (),
           0), 1)
FROM (FROM {{prepare_median_dataset}} JOIN {{_training_flags}} USING (row_id))
