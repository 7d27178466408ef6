-- Every fit that a run planned, with its seconds if it is done.
-- uses: timed_fits
WITH steps AS (SELECT *, unnest(list_distinct(feature_counts)) AS n_features FROM study_runs),
models AS (SELECT *, unnest(list_distinct(model_names)) AS model_name FROM steps),
repeats AS (SELECT *, unnest(range(n_repeats)) AS repeat_no FROM models),
fits AS (SELECT *, unnest(range(n_folds)) AS fold_no, 0 AS param_idx FROM repeats)
SELECT run_id, n_features, model_name, fit_seconds
FROM fits LEFT JOIN timed_fits USING (run_id, n_features, repeat_no, model_name, param_idx, fold_no)
