-- Each sample's part in every fit of both repeats. `fold_no` is the fold that is held out.
-- uses: stratified_folds
SELECT repeat_no, held_out AS fold_no, row_id, label, own_fold <> held_out AS is_training
FROM (SELECT repeat_no, row_id, label, fold_no AS own_fold, unnest([0, 1, 2, 3, 4]) AS held_out
      FROM stratified_folds)
