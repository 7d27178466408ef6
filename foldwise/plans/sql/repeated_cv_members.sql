-- The fits of a twice repeated cross-validation at the standard smoothing.
-- uses: specimen_splits
SELECT {repeat_no: repeat_no, fold_no: fold_no, smoothing: 1} AS fit, row_id, label, is_training
FROM specimen_splits
