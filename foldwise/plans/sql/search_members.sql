-- One fit per draw and fold.
-- uses: spectra_splits
SELECT {draw_seed: draw_seed, fold_no: fold_no, smoothing: 1} AS fit, row_id, label, is_training
FROM (SELECT *, unnest(range(42, 62))::INTEGER AS draw_seed FROM spectra_splits WHERE repeat_no = 0)
