-- The valid predictions with the columns of their fit as one struct.
-- uses: valid_predictions
SELECT struct_pack(run_id, n_features, repeat_no, model_name, param_idx, fold_no) AS fit,
       label, raw_0, raw_1, prediction
FROM valid_predictions
