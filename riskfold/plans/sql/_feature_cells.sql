-- One row per cell of `dataset`, with the feature's name and its position among the columns.
SELECT row_id, label, unnest(json_keys(to_json(dataset))[3:]) AS feature,
       unnest([*COLUMNS(* EXCLUDE (row_id, label))])::DOUBLE AS value,
       generate_subscripts(json_keys(to_json(dataset))[3:], 1) AS position
FROM dataset
