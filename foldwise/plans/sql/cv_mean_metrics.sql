-- uses: fold_metrics
SELECT run_id, n_features, repeat_no, model_name, param_idx, metric,
       count(amount) AS n_folds, avg(amount) AS mean_value, min(amount) AS min_value, max(amount) AS max_value
FROM fold_metrics
UNPIVOT INCLUDE NULLS (amount FOR metric IN (auc, specificity, weighted_precision, weighted_recall, accuracy, f1))
GROUP BY ALL
