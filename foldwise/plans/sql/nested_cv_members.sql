-- Per smoothing and outer fold: five inner fits, and the outer fit, whose `inner_fold` is -1.
-- uses: specimen_splits, smoothing_grid
WITH dealt AS (
    SELECT *, (row_number() OVER (PARTITION BY fold_no, label ORDER BY md5('42:1:' || row_id)) - 1) % 5 AS own
    FROM specimen_splits
    WHERE repeat_no = 0 AND is_training
), parts AS (
    SELECT fold_no, inner_fold, row_id, label, own <> inner_fold AS is_training
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS inner_fold FROM dealt)
    UNION ALL
    SELECT fold_no, -1, row_id, label, is_training FROM specimen_splits WHERE repeat_no = 0
)
SELECT struct_insert(entry, fold_no := fold_no, inner_fold := inner_fold) AS fit, row_id, label, is_training
FROM (SELECT *, unnest((SELECT entries FROM smoothing_grid)) AS entry FROM parts)
