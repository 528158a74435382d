-- Adds the nine ratios to the rows of `records`.
SELECT *,
       CASE WHEN qt_mat > 0 THEN coalesce(qt_conc, 0) / qt_mat * 100 ELSE 0 END AS taxa_conclusao,
       CASE WHEN qt_mat > 0 THEN coalesce(qt_ing, 0) / qt_mat ELSE 0 END AS razao_ing_mat,
       CASE WHEN qt_vg_total > 0 THEN coalesce(qt_vg_total_ead, 0) / qt_vg_total ELSE 0 END AS proporcao_ead,
       CASE WHEN qt_vg_total > 0 THEN coalesce(qt_vg_total_noturno, 0) / qt_vg_total ELSE 0 END AS proporcao_noturno,
       CASE WHEN qt_mat > 0 THEN coalesce(qt_mat_financ, 0) / qt_mat ELSE 0 END AS indice_financiamento,
       CASE WHEN qt_ing > 0 THEN coalesce(qt_ing_fies, 0) / qt_ing ELSE 0 END AS proporcao_fies,
       CASE WHEN qt_ing > 0 THEN coalesce(qt_ing_prounip, 0) / qt_ing ELSE 0 END AS proporcao_prounip,
       CASE WHEN qt_ing > 0 THEN coalesce(qt_ing_18_24, 0) / qt_ing ELSE 0 END AS proporcao_18_24,
       CASE WHEN qt_ing > 0 THEN coalesce(qt_ing_fem, 0) / qt_ing ELSE 0 END AS proporcao_fem
FROM records
