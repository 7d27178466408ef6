-- uses: spectra_cells AS cells, feature_sweep_members AS members, drawn_features AS used
-- uses: bayes_scores AS scored, scored_metrics
SELECT fit.n_features, fit.repeat_no,
       sum(tp + fp + fn + tn)::BIGINT AS n_samples,
       avg(auc) AS auc,
       avg(specificity) AS specificity,
       avg(weighted_precision) AS weighted_precision,
       avg(weighted_recall) AS weighted_recall,
       avg(accuracy) AS accuracy,
       avg(f1) AS f1
FROM scored_metrics
GROUP BY ALL
