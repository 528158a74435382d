SELECT row_id,
       (proporcao_ead > 0.5)::INT AS ead_predominante,
       (indice_financiamento > 0.7)::INT AS financ_alto,
       (qt_ing < 50)::INT AS curso_pequeno,
       CASE WHEN proporcao_18_24 + 0.1 > 0 THEN proporcao_fem / (proporcao_18_24 + 0.1) ELSE 0 END AS razao_fem_18_24,
       CASE WHEN qt_ing <= 0 THEN -1 WHEN qt_ing <= 30 THEN 0 WHEN qt_ing <= 100 THEN 1
            WHEN qt_ing <= 300 THEN 2 ELSE 3 END AS tamanho_categoria,
       CASE WHEN proporcao_ead + 0.1 > 0 THEN indice_financiamento / (proporcao_ead + 0.1)
           ELSE 0 END AS razao_financ_ead,
       CASE WHEN qt_vg_total > 0 THEN qt_ing / qt_vg_total ELSE 0 END AS taxa_preenchimento,
       CASE WHEN qt_vg_total > 0 THEN qt_inscrito_total / qt_vg_total ELSE 0 END AS razao_inscritos_vagas,
       (razao_inscritos_vagas > 2)::INT AS curso_competitivo
FROM {{common_features}}
