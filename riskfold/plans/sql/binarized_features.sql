SELECT row_id, label, (COLUMNS(* EXCLUDE (row_id, label)) > 0)::DOUBLE FROM {{prepare_median_dataset}}
