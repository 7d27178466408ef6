"""Key columns for each level of a logged run."""

# A run has one step per feature count. A step cross-validates each model and parameter grid entry once per
# repeat, a cross-validation has one fit per held-out fold, and a fit scores that fold's samples.
STEP_KEYS = ("run_id", "n_features")
REPEAT_KEYS = (*STEP_KEYS, "repeat_no")
CROSS_VALIDATION_KEYS = (*REPEAT_KEYS, "model_name", "param_idx")
FIT_KEYS = (*CROSS_VALIDATION_KEYS, "fold_no")
PREDICTION_KEYS = (*FIT_KEYS, "row_id")

# Grouping keys across a step's repeats and folds: per model, and per model and parameter grid entry.
MODEL_SELECTION_KEYS = (*STEP_KEYS, "model_name")
CANDIDATE_KEYS = (*MODEL_SELECTION_KEYS, "param_idx")
