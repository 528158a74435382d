WITH real_folds AS (
    FROM {{_folds}} WHERE is_real
), top_two AS (
    SELECT run_id, list(model_name ORDER BY place)[1] AS model_a, list(model_name ORDER BY place)[2] AS model_b
    FROM {{audited_ranking}} SEMI JOIN real_folds USING (run_id, model_name)
    GROUP BY run_id HAVING count(*) > 1
), pairs AS (
    SELECT top_two.run_id, round(a.recall - b.recall, 9) AS difference
    FROM top_two
    JOIN real_folds AS a ON a.run_id = top_two.run_id AND a.model_name = model_a
    JOIN real_folds AS b ON b.run_id = top_two.run_id AND b.model_name = model_b AND b.fold = a.fold
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id ORDER BY abs(difference))
              + (count(*) OVER (PARTITION BY run_id, abs(difference)) - 1) / 2 AS mean_rank
    FROM pairs WHERE difference != 0
), sums AS (
    SELECT run_id, list(mean_rank) AS ranks, count(*)::INT AS n,
           least(sum(mean_rank * (difference > 0)::INT), sum(mean_rank * (difference < 0)::INT)) AS statistic
    FROM ranked GROUP BY run_id
), tests AS (
    SELECT *, least(1, 2 * len([
               signs FOR signs IN range(1 << n)
               IF list_sum([ranks[i + 1] * ((signs >> i) & 1) FOR i IN range(n)]) <= statistic
           ]) / (1 << n)) AS p_value
    FROM sums
)
SELECT run_id, model_a, model_b, (SELECT count(*)::INT FROM pairs WHERE pairs.run_id = top_two.run_id) AS n_pairs,
       coalesce(n, 0) AS n_used, statistic, p_value, coalesce(p_value < 0.05, false) AS significant
FROM top_two LEFT JOIN tests USING (run_id)
