WITH chosen AS (
    SELECT *, split_part(file_path, '/', 2) AS folder, lower(split_part(file_path, '/', -1)) AS name,
           3 * regexp_matches(name, '5fold|summary|resultados')::INT + 5 * contains(name, 'metrics_summary')::INT
           + contains(lower(file_path), 'artifacts')::INT AS relevance
    FROM {{metric_file_parsing}} JOIN metric_files USING (file_id, run_id)
    WHERE NOT regexp_matches(name, 'por_fold|per_fold|feature_importance|all_experiments|confusion_matrix|benchmark'
                                   || '|hiperparametr|hyperparam|best_params|metrics_by_fold')
    QUALIFY row_number() OVER (PARTITION BY run_id, folder ORDER BY relevance DESC, file_id) = 1
)
SELECT run_id, folder, file_id,
       coalesce(modelo, CASE
           WHEN lower(folder) = 'naive_bayes' THEN 'Naive Bayes'
           WHEN lower(folder) IN ('regressao_logistica', 'logistic_regression') THEN 'Regressão Logística'
           WHEN lower(folder) IN ('arvore_de_decisao', 'decision_tree') THEN 'Árvore de Decisão'
           WHEN lower(folder) = 'svm' THEN 'SVM'
           WHEN lower(folder) IN ('redes_neurais', 'neural_network') THEN 'Rede Neural'
           ELSE array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN split(folder, '_')], ' ') END)
               AS model_name,
       accuracy, prec, recall, f1, 0.45 * recall + 0.30 * f1 + 0.15 * prec + 0.10 * accuracy AS score,
       (rank() OVER (PARTITION BY run_id ORDER BY round(score, 9) DESC))::INT AS place
FROM chosen
WHERE score IS NOT NULL
