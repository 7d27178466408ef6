-- uses: valid_predictions
WITH ballots AS (
    SELECT *, list_position(['naive_bayes', 'random_forest', 'linear_svm', 'perceptron'], model_name) AS place,
           sum(is_right::INT) OVER one_sample AS n_right
    FROM valid_predictions
    WHERE param_idx = 0 AND place IS NOT NULL
    WINDOW one_sample AS (PARTITION BY run_id, n_features, repeat_no, fold_no, row_id)
    QUALIFY count(*) OVER one_sample = 4
)
SELECT run_id, n_features, repeat_no, count(*) AS n_samples,
       count(*) FILTER (n_right = 2) AS n_tied,
       count(*) FILTER (n_right = 0) AS n_all_wrong,
       (count(*) FILTER (n_right > 2) + n_tied / 2) / n_samples AS vote_accuracy,
       model_name AS best_model,
       count(*) FILTER (is_right) / n_samples AS best_accuracy,
       vote_accuracy - best_accuracy AS gain
FROM ballots
GROUP BY run_id, n_features, repeat_no, model_name, place
QUALIFY row_number() OVER (PARTITION BY run_id, n_features, repeat_no ORDER BY best_accuracy DESC, place) = 1
