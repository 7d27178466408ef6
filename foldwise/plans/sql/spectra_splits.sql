-- Each sample's part in every fit of both repeats. `fold_no` is the fold that is held out.
-- uses: spectra_samples
WITH dealt AS (
    SELECT *, (row_number() OVER shuffled - 1) % 5 AS own_fold
    FROM (SELECT unnest([0, 1]) AS repeat_no, row_id, label FROM spectra_samples)
    WINDOW shuffled AS (PARTITION BY repeat_no, label ORDER BY md5('42:' || repeat_no || ':' || row_id))
)
SELECT repeat_no, fold_no, row_id, label, own_fold <> fold_no AS is_training
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold_no FROM dealt)
