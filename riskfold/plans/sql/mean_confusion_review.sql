WITH means AS (
    SELECT run_id, model_name, avg(tp) AS tp_mean, avg(fp) AS fp_mean, avg(fn) AS fn_mean, avg(tn) AS tn_mean,
           avg(n_positive) AS positives, avg(n_rows - n_positive) AS negatives
    FROM {{_folds}} WHERE has_counts AND is_real GROUP BY ALL
)
SELECT * EXCLUDE (positives, negatives),
       round_even(tp_mean, 0)::BIGINT AS tp, (round_even(negatives, 0) - round_even(tn_mean, 0))::BIGINT AS fp,
       round_even(positives, 0)::BIGINT - tp AS fn, round_even(tn_mean, 0)::BIGINT AS tn,
       fn_mean > tp_mean AS misses_positives, fp_mean > 500 AS many_false_alarms,
       tn_mean > 2400 AND fn_mean < 800 AS well_balanced
FROM means
