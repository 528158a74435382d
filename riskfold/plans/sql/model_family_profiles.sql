WITH families (family, keywords) AS (
    VALUES ('Regressão Logística', 'regress|logist'), ('Árvore de Decisão', 'arvore|decis|tree'),
           ('SVM', 'svm|support vector'), ('Naive Bayes', 'naive|bayes'), ('Rede Neural', 'rede|neural|mlp')
)
SELECT run_id, family, model_name, recall, prec,
       CASE WHEN recall >= 0.9 THEN 'detection' WHEN recall >= 0.8 THEN 'compromise'
           ELSE 'conservative' END AS recall_profile,
       prec >= 0.85 AS high_precision
FROM {{compare_metric_files}} JOIN families ON regexp_matches(lower(model_name), keywords)
QUALIFY row_number() OVER (PARTITION BY run_id, family ORDER BY recall DESC, file_id) = 1
