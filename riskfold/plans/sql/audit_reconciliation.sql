WITH pre AS (
    FROM {{compare_metric_files}}
    QUALIFY row_number() OVER (PARTITION BY run_id, model_name ORDER BY place, file_id) = 1
)
SELECT run_id, model_name,
       CASE WHEN pre.place IS NULL THEN 'post_only' WHEN post.place IS NULL THEN 'pre_only' ELSE 'both' END AS found_in,
       pre.accuracy AS accuracy_pre, post.accuracy AS accuracy_post, accuracy_post - accuracy_pre AS accuracy_delta,
       pre.prec AS prec_pre, post.prec AS prec_post, prec_post - prec_pre AS prec_delta,
       pre.recall AS recall_pre, post.recall AS recall_post, recall_post - recall_pre AS recall_delta,
       pre.f1 AS f1_pre, post.f1 AS f1_post, f1_post - f1_pre AS f1_delta
FROM pre FULL JOIN {{audited_ranking}} AS post USING (run_id, model_name)
