-- uses: split_features_target, files_with_target
WITH files AS (
    SELECT file_id, greatest(count(DISTINCT line_no) FILTER (line_text <> '') - 1, 0) AS n_lines
    FROM upload_lines GROUP BY file_id
), classes AS (
    SELECT file_id, class_name, count(*) AS n, min(list_min(features)) AS lowest
    FROM split_features_target
    WHERE class_name IS NOT NULL AND list_count(features) = len(features)
    GROUP BY ALL
)
SELECT file_id, n_lines,
       coalesce(sum(n), 0)::BIGINT AS n_usable,
       count(n) AS n_classes,
       CASE WHEN file_id NOT IN (SELECT file_id FROM files_with_target) THEN 'no_target'
            WHEN count(n) = 0 THEN 'no_rows'
            WHEN count(n) <> 2 THEN 'not_binary'
            WHEN min(n) < 5 THEN 'small_class'
            WHEN min(lowest) < 0 THEN 'negative'
            ELSE 'ready'
       END AS verdict
FROM files LEFT JOIN classes USING (file_id)
GROUP BY file_id, n_lines
