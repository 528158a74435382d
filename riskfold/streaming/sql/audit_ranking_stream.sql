SELECT run_id, count(*) AS n_models, count(*) FILTER (passed) AS n_passing,
       arg_min(model_name, place) FILTER (passed) AS leader, arg_min(score, place) FILTER (passed) AS leader_score
FROM {{audited_ranking}}
GROUP BY run_id
