-- uses: specimen_samples
SELECT repeat_no, row_id, label,
       (('0x' || md5('42:' || repeat_no || ':' || row_id)[1:12])::BIGINT % 5)::INTEGER AS fold_no
FROM (SELECT unnest([0, 1]) AS repeat_no, row_id, label FROM specimen_samples)
