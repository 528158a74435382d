SELECT DISTINCT * RENAME (y_true AS label, y_pred AS predicted), struct_pack(run_id, model_name, fold) AS g
FROM predictions
