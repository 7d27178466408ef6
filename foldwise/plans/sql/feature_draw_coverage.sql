-- uses: valid_predictions
WITH accuracies AS (
    SELECT run_id, n_features, avg(is_right::INTEGER) AS accuracy FROM valid_predictions GROUP BY ALL
), drawn AS (
    SELECT DISTINCT run_id, n_features, unnest(feature_names) AS column_name FROM feature_draws
), expected AS (
    SELECT column_name, unnest((SELECT list(DISTINCT n_features) FROM feature_draws)) AS n_features
    FROM spectra_columns WHERE column_name <> 'Class'
)
SELECT column_name, n_features,
       count(run_id) AS n_draws, count(accuracy) AS n_scored, avg(accuracy) AS mean_accuracy
FROM expected LEFT JOIN drawn USING (column_name, n_features) LEFT JOIN accuracies USING (run_id, n_features)
GROUP BY ALL
