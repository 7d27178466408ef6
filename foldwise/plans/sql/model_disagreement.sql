-- uses: valid_predictions
SELECT run_id, n_features, repeat_no, a.model_name AS model_a, b.model_name AS model_b,
       count(*) FILTER (a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
       pow(only_a - only_b, 2) / nullif(only_a + only_b, 0) AS mcnemar
FROM valid_predictions a JOIN valid_predictions b USING (run_id, n_features, repeat_no, param_idx, fold_no, row_id)
WHERE param_idx = 0 AND a.model_name < b.model_name
GROUP BY run_id, n_features, repeat_no, model_a, model_b
