-- uses: grid_search, specimen_totals
SELECT metric, label, feature_idx, param_idx, smoothing,
       ln((n_label + smoothing) / (n_all + 2 * smoothing)) AS log_prior,
       ln((feature_sum + smoothing) / (label_sum + 64 * smoothing)) AS log_weight
FROM (SELECT *, unnest([0, 1]) AS label FROM grid_search WHERE is_best) JOIN specimen_totals USING (label)
