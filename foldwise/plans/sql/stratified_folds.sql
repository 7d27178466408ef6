-- uses: specimen_samples
SELECT repeat_no, row_id, label,
       ((row_number() OVER shuffled - 1) % 5)::INTEGER AS fold_no
FROM (SELECT unnest([0, 1]) AS repeat_no, row_id, label FROM specimen_samples)
WINDOW shuffled AS (PARTITION BY repeat_no, label ORDER BY md5('42:' || repeat_no || ':' || row_id), row_id)
