-- One fit per smoothing and fold.
-- uses: specimen_splits, smoothing_grid
SELECT struct_insert(entry, fold_no := fold_no) AS fit, row_id, label, is_training
FROM (SELECT *, unnest((SELECT entries FROM smoothing_grid)) AS entry FROM specimen_splits)
WHERE repeat_no = 0
