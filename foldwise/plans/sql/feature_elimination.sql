-- uses: spectra_cells AS cells, feature_sweep_members AS members, surviving_features AS used, bayes_scores
SELECT fit.fold_no, fit.n_features, column_nos, accuracy
FROM (SELECT fit, list(idx ORDER BY idx) AS column_nos FROM used GROUP BY fit)
JOIN (SELECT fit, avg((label = prediction)::INTEGER) AS accuracy FROM bayes_scores GROUP BY fit) USING (fit)
