-- uses: cv_mean_metrics
SELECT run_id, n_features, repeat_no, model_name, metric, count(*) OVER contest AS n_candidates,
       param_idx, mean_value, param_name, param_value
FROM cv_mean_metrics LEFT JOIN param_grid USING (model_name, param_idx)
WHERE mean_value IS NOT NULL
WINDOW contest AS (PARTITION BY run_id, n_features, repeat_no, model_name, metric)
QUALIFY row_number() OVER (contest ORDER BY round(mean_value, 9) DESC, param_idx) = 1
