-- The valid predictions, with all repeats and folds of a model taken as one fit.
-- uses: valid_predictions
SELECT struct_pack(run_id, n_features, model_name, param_idx) AS fit, label, raw_1, prediction, logged_at
FROM valid_predictions
