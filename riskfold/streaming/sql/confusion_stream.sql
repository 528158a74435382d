WITH scored AS (
    SELECT struct_pack(scored_day := make_timestamp(epoch_us(scored_at))::DATE, model_name) AS g, label, predicted
    FROM {{_predictions}} WHERE split_name = 'validation'
)
SELECT g.*, * EXCLUDE (g) FROM {{_confusion}}
