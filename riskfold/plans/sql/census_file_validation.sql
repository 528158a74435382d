SELECT file_id,
       CASE WHEN header IS NULL THEN 'no_header' WHEN len(absent) > 0 THEN 'missing_columns'
            WHEN NOT bool_or(is_loaded) THEN 'empty' ELSE 'ok' END AS status,
       coalesce(array_to_string(absent, ','), '') AS missing_columns,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (is_loaded) AS loaded_lines,
       count(*) FILTER (is_data AND file_is_usable AND NOT is_loaded) AS malformed_lines,
       coalesce(sum(len([
           name FOR name IN required
           IF name != 'no_curso'
              AND NOT regexp_full_match(cells[list_position(header, name)], ' *(-?[0-9]{1,18}(\.0)?)? *')
       ])) FILTER (is_loaded), 0)::BIGINT AS bad_cells
FROM {{_delivered_lines}}
GROUP BY file_id, header, absent
