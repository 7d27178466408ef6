-- The drawn features of each fit in the relation `members`.
-- uses: spectra_draws
SELECT fit, column_no AS idx
FROM (SELECT DISTINCT fit FROM members) JOIN spectra_draws ON n_features = fit.n_features
