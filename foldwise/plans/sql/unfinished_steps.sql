-- uses: planned_fits
SELECT run_id, n_features,
       count(*) AS n_planned,
       count(fit_seconds) AS n_done,
       string_agg(DISTINCT model_name, ',' ORDER BY model_name) FILTER (fit_seconds IS NULL) AS missing_models,
       n_features = min(n_features) OVER (PARTITION BY run_id) AS restart_here
FROM planned_fits
GROUP BY run_id, n_features
HAVING n_done < n_planned
