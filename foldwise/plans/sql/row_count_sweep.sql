-- uses: specimen_cells AS cells, row_count_sweep_members AS members, all_features AS used, bayes_scores
SELECT fit.train_percent, fit.fold_no, n_train,
       count(*) AS n_validation,
       avg((label = prediction)::INTEGER) AS accuracy
FROM bayes_scores JOIN (SELECT fit, count(*) AS n_train FROM members WHERE is_training GROUP BY fit) USING (fit)
GROUP BY ALL
