-- uses: metrics_by_repeat
WITH steps AS (
    SELECT run_id, model_name, n_features, mean_value AS accuracy,
           round(max(mean_value) OVER (PARTITION BY run_id, model_name) - mean_value, 9) <= 0.01 AS is_close
    FROM metrics_by_repeat WHERE metric = 'accuracy'
)
SELECT run_id, model_name, n_features, accuracy,
       lag(n_features) OVER rising AS previous_n_features,
       CASE WHEN abs(accuracy - lag(accuracy) OVER rising) < 1e-9 THEN 0
            ELSE accuracy - lag(accuracy) OVER rising END AS gain,
       is_close AND sum(is_close::INTEGER) OVER rising = 1 AS is_enough
FROM steps
WINDOW rising AS (PARTITION BY run_id, model_name ORDER BY n_features)
