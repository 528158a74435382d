WITH classes AS (
    SELECT run_id, model_name, fold, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives
    FROM {{_predictions}} WHERE split_name = 'validation' GROUP BY ALL
), guesses AS (
    SELECT *, unnest(['sempre_positivo', 'sempre_majoritario']) AS baseline,
           unnest([1, (positives >= negatives)::INT]) AS guess
    FROM classes
), counts AS (
    SELECT run_id, model_name, fold, baseline, guess * positives AS tp, guess * negatives AS fp,
           positives - tp AS fn, negatives - fp AS tn
    FROM guesses
)
SELECT *, 0.5::DOUBLE AS roc_auc, (tp + fn) / (tp + fp + fn + tn) AS pr_auc FROM {{_with_rates}}
