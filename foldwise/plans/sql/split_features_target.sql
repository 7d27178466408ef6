-- uses: upload_cells, files_with_target
SELECT file_id, line_no,
       max(cell) FILTER (column_name = 'Class' AND NOT is_missing) AS class_name,
       list(amount ORDER BY column_no) FILTER (column_name <> 'Class') AS features
FROM upload_cells JOIN files_with_target USING (file_id)
GROUP BY ALL
