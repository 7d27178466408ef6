-- uses: metrics_by_repeat, fit_time_summary, feature_list
WITH quality AS (
    SELECT run_id, n_features, model_name, map(list(metric), list(repeat_values)) AS lists
    FROM metrics_by_repeat GROUP BY ALL
), draws AS (
    SELECT DISTINCT run_id, n_features, draw_seconds AS t1, build_seconds AS t2 FROM feature_draws
)
SELECT run_id, n_features, model_name, '-' AS params, features, t1, t2, t4, t5_mean, t5_std, t5,
       coalesce(lists['auc'], []) AS auc,
       coalesce(lists['specificity'], []) AS specificity,
       lists['weighted_precision'] AS weighted_precision,
       lists['weighted_recall'] AS weighted_recall,
       lists['accuracy'] AS accuracy,
       lists['f1'] AS f1
FROM quality
LEFT JOIN fit_time_summary USING (run_id, n_features, model_name)
LEFT JOIN feature_list USING (run_id, n_features)
LEFT JOIN draws USING (run_id, n_features)
