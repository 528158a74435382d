WITH old_set AS {{prepare_threshold_dataset}}, new_set AS {{prepare_median_dataset}}, sides AS (
    SELECT (SELECT list(label) FROM old_set) AS old_labels, (SELECT list(label) FROM new_set) AS new_labels,
           (SELECT json_keys(to_json(old_set))[3:] FROM old_set LIMIT 1) AS old_names,
           (SELECT json_keys(to_json(new_set))[3:] FROM new_set LIMIT 1) AS new_names
)
SELECT len(old_labels) AS rows_old, len(new_labels) AS rows_new,
       len(old_names) AS features_old, len(new_names) AS features_new,
       rows_old - list_sum(old_labels)::BIGINT AS negatives_old,
       rows_new - list_sum(new_labels)::BIGINT AS negatives_new,
       rows_old - negatives_old AS positives_old, rows_new - negatives_new AS positives_new,
       positives_old / rows_old AS positive_rate_old, positives_new / rows_new AS positive_rate_new,
       coalesce(array_to_string(list_sort([n FOR n IN old_names IF n NOT IN new_names]), ','), '') AS only_in_old,
       coalesce(array_to_string(list_sort([n FOR n IN new_names IF n NOT IN old_names]), ','), '') AS only_in_new,
       rows_old = rows_new AS rows_match, features_old = features_new AS feature_count_match,
       list_sort(old_names) = list_sort(new_names) AS feature_names_match,
       list_sort(list_distinct(old_labels)) = list_sort(list_distinct(new_labels)) AS classes_match,
       rows_match AND feature_count_match AND feature_names_match AND classes_match AS compatible
FROM sides
