-- uses: valid_predictions
WITH fits AS (
    SELECT run_id, n_features, repeat_no, fold_no, model_name, count(*) FILTER (is_right) / count(*) AS accuracy
    FROM valid_predictions WHERE param_idx = 0 GROUP BY ALL
), differences AS (
    SELECT run_id, n_features, a.model_name AS model_a, b.model_name AS model_b, a.accuracy - b.accuracy AS d
    FROM fits a JOIN fits b USING (run_id, n_features, repeat_no, fold_no)
    WHERE a.model_name < b.model_name
)
SELECT run_id, n_features, model_a, model_b,
       count(*) AS n_pairs,
       count(*) FILTER (d > 0) AS wins_a,
       count(*) FILTER (d < 0) AS wins_b,
       CASE WHEN abs(avg(d)) < 1e-9 THEN 0 ELSE avg(d) END AS mean_diff,
       CASE WHEN stddev_samp(d) >= 1e-9 THEN mean_diff * sqrt(n_pairs) / stddev_samp(d) END AS t_value
FROM differences
GROUP BY run_id, n_features, model_a, model_b
