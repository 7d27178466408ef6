-- uses: split_features_target
SELECT *,
       count(*) OVER (PARTITION BY file_id) AS n_classes,
       CASE WHEN n_classes <= 2
            THEN row_number() OVER (PARTITION BY file_id ORDER BY first_line_no) - 1 END::INTEGER AS label
FROM (SELECT file_id, class_name, count(*) AS n_rows, min(line_no) AS first_line_no
      FROM split_features_target
      WHERE class_name IS NOT NULL
      GROUP BY ALL)
