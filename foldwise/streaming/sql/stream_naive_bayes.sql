-- uses: specimen_totals, specimen_classes
SELECT label, feature_idx, class_name,
       n_label AS n_samples,
       ln((n_label + 1) / (n_all + 2)) AS log_prior,
       ln((feature_sum + 1) / (label_sum + 64)) AS log_weight
FROM specimen_totals JOIN specimen_classes USING (label)
