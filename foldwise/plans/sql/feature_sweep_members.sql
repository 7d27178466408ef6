-- One fit per feature count, repeat and fold.
-- uses: spectra_splits
SELECT {n_features: n_features, repeat_no: repeat_no, fold_no: fold_no, smoothing: 1} AS fit,
       row_id, label, is_training
FROM (SELECT *, unnest([10, 50, 100, 500, 1000, 5000, 10000]) AS n_features FROM spectra_splits)
