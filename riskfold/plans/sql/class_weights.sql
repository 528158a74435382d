SELECT row_id, label,
       count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS balanced_weight,
       (label + 1)::DOUBLE AS fixed_weight
FROM {{_labelled_census}}
