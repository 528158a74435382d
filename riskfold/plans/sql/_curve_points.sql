-- One row per group `g` of `scored` and distinct finite score, with the running counts down to it.
SELECT g, score, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(positives) OVER down)::BIGINT AS tp, (sum(negatives) OVER down)::BIGINT AS fp,
       sum(positives) OVER (PARTITION BY g) AS all_positives, sum(negatives) OVER (PARTITION BY g) AS all_negatives,
       row_number() OVER down AS point_no
FROM scored WHERE isfinite(score)
GROUP BY g, score
WINDOW down AS (PARTITION BY g ORDER BY score DESC)
