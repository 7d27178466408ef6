-- uses: cv_mean_metrics
SELECT run_id, n_features, model_name, metric,
       list(repeat_no ORDER BY repeat_no) AS repeat_nos,
       list(best ORDER BY repeat_no) AS repeat_values,
       avg(best) AS mean_value,
       CASE WHEN stddev_pop(best) < 1e-9 THEN 0 ELSE stddev_pop(best) END AS std_value
FROM (SELECT run_id, n_features, model_name, metric, repeat_no, max(mean_value) AS best
      FROM cv_mean_metrics WHERE mean_value IS NOT NULL GROUP BY ALL)
GROUP BY ALL
