-- uses: metrics_by_repeat, fit_time_summary
WITH choices AS (
    SELECT run_id, n_features, model_name, mean_value AS accuracy, t5_mean AS fit_seconds,
           round(mean_value, 9) AS a, round(t5_mean, 9) AS t
    FROM metrics_by_repeat JOIN fit_time_summary USING (run_id, n_features, model_name)
    WHERE metric = 'accuracy'
), counted AS (
    SELECT * EXCLUDE (a, t),
           (SELECT count(*) FROM choices other
            WHERE other.run_id = own.run_id AND other.a >= own.a AND other.t <= own.t
              AND (other.a > own.a OR other.t < own.t)) AS n_better
    FROM choices own
)
SELECT *, n_better = 0 AS on_frontier FROM counted
