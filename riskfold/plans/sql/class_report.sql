WITH counts AS (
    SELECT run_id, model_name, class, count(*) FILTER (label = class) AS support,
           count(*) FILTER (predicted = class) AS called, count(*) FILTER (label = class AND predicted = class) AS hits
    FROM (SELECT *, unnest([0, 1]) AS class FROM {{_predictions}} WHERE split_name = 'validation')
    GROUP BY ALL
)
SELECT run_id, model_name, class AS label, support, hits / greatest(called, 1) AS prec,
       hits / greatest(support, 1) AS recall, 2 * hits / greatest(called + support, 1) AS f1
FROM counts
