WITH dataset AS (
    SELECT * FROM {{common_features}} JOIN {{tree_features}} USING (row_id)
), binned AS (
    SELECT *, count(*) OVER (PARTITION BY feature) AS n,
           32 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1) // n AS bin
    FROM {{_feature_cells}}
), shares AS (
    SELECT feature, position, bin, count(*) / n AS joint,
           sum(count(*)) OVER (PARTITION BY feature, bin) / n AS of_bin,
           sum(count(*)) OVER (PARTITION BY feature, label) / n AS of_label
    FROM binned GROUP BY feature, position, n, bin, label
)
SELECT feature, count(DISTINCT bin)::INT AS n_bins, sum(joint * ln(joint / (of_bin * of_label))) AS mutual_info,
       (row_number() OVER (ORDER BY round(mutual_info, 12) DESC, position))::INT AS place, place <= 21 AS selected
FROM shares
GROUP BY feature, position
