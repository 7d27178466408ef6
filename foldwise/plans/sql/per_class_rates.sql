-- uses: valid_predictions
SELECT run_id, n_features, repeat_no, model_name, param_idx, metric_label,
       count(*) FILTER (label = metric_label AND prediction = metric_label) AS tp,
       count(*) FILTER (label <> metric_label AND prediction = metric_label) AS fp,
       count(*) FILTER (label = metric_label AND prediction <> metric_label) AS fn,
       count(*) FILTER (label <> metric_label AND prediction <> metric_label) AS tn,
       tp / nullif(tp + fp, 0) AS class_precision,
       tp / nullif(tp + fn, 0) AS class_recall,
       fp / nullif(fp + tn, 0) AS false_positive_rate,
       tn / nullif(fp + tn, 0) AS specificity,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS class_f1
FROM (SELECT *, unnest([0, 1]) AS metric_label FROM valid_predictions)
GROUP BY run_id, n_features, repeat_no, model_name, param_idx, metric_label
