WITH usable AS (
    SELECT prediction_id, g, split_name, CASE WHEN isfinite(score) THEN score END AS p,
           CASE WHEN isfinite(margin) THEN margin END AS m
    FROM {{_predictions}}
)
SELECT prediction_id,
       CASE WHEN count(p) OVER slice > 0 THEN 'probability'
            WHEN max(m) OVER slice > min(m) OVER slice THEN 'margin' ELSE 'unavailable' END AS score_source,
       CASE score_source WHEN 'probability' THEN p
            WHEN 'margin' THEN (m - min(m) OVER slice) / (max(m) OVER slice - min(m) OVER slice) END AS usable_score
FROM usable
WINDOW slice AS (PARTITION BY g, split_name)
