-- uses: upload_fields, upload_cells
SELECT file_id, column_no::INTEGER AS column_no, column_name,
       CASE WHEN count(*) FILTER (NOT is_missing) = 0 THEN 'empty'
            WHEN bool_and(is_missing OR regexp_full_match(cell, ' *[+-]?[0-9]+ *')) THEN 'integer'
            WHEN bool_and(is_missing OR amount IS NOT NULL) THEN 'double'
            ELSE 'string'
       END AS inferred_type,
       count(*) FILTER (NOT is_missing) AS n_values,
       count(*) FILTER (is_missing) AS n_missing
FROM (SELECT file_id, unnest(range(len(header))) AS column_no, unnest(header) AS column_name
      FROM upload_fields WHERE is_header)
LEFT JOIN upload_cells USING (file_id, column_no, column_name)
GROUP BY file_id, column_no, column_name
