-- The table as it would be computed from all rows at once.
-- uses: valid_predictions
WITH fits AS (
    SELECT run_id, n_features, model_name, param_idx, repeat_no, fold_no,
           count(*) AS n, avg(is_right::INTEGER) AS accuracy
    FROM valid_predictions GROUP BY ALL
), loads AS (
    SELECT DISTINCT run_id, n_features, model_name, param_idx, date_trunc('week', logged_at)::DATE AS monday
    FROM valid_predictions
)
SELECT *
FROM (SELECT run_id, n_features, model_name, param_idx,
             sum(n)::BIGINT AS n_rows, count(*) AS n_fits, avg(accuracy) AS accuracy
      FROM fits GROUP BY ALL)
JOIN (SELECT run_id, n_features, model_name, param_idx,
             min(monday) AS first_week, max(monday) AS last_week, count(*)::INTEGER AS n_loads
      FROM loads GROUP BY ALL) USING (run_id, n_features, model_name, param_idx)
