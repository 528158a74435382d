WITH earlier AS MATERIALIZED {{compare_metric_files}}
SELECT run_id, model_name, validated_score, validated.place AS validated_place, audited.place AS audited_place,
       (SELECT min(earlier.place) FROM earlier
        WHERE earlier.run_id = validated.run_id
          AND contains(earlier.model_name, split_part(trim(validated.model_name), ' ', 1))) AS pre_audit_place
FROM {{final_validation}} AS validated JOIN {{audited_ranking}} AS audited USING (run_id, model_name)
