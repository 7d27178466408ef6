-- uses: specimen_cells AS cells, repeated_cv_members AS members, all_features AS used
-- uses: bayes_scores AS scored, scored_metrics
SELECT fit.repeat_no, fit.fold_no, * EXCLUDE (fit)
FROM (SELECT fit, count(*) AS n_train FROM members WHERE is_training GROUP BY fit)
JOIN scored_metrics USING (fit)
