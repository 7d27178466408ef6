-- The naive Bayes entries of the grid, as one list.
SELECT list({param_idx: param_idx, smoothing: param_value}) AS entries
FROM param_grid
WHERE model_name = 'naive_bayes'
