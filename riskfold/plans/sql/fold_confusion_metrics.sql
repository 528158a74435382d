WITH scored AS (FROM {{_predictions}} WHERE split_name = 'validation')
SELECT g.*, * EXCLUDE (g) FROM {{_confusion}}
