SELECT file_id, line_no,
       CASE WHEN header IS NULL THEN 'no_header' WHEN len(absent) > 0 THEN 'missing_columns'
            WHEN cells IS NULL THEN 'open_quote' ELSE 'field_count' END AS reason
FROM {{_delivered_lines}}
WHERE is_data AND NOT is_loaded
