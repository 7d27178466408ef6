-- uses: spectra_cells AS cells, search_members AS members, search_features AS used, bayes_scores
WITH folds AS (
    SELECT fit.draw_seed, fit.fold_no, avg((label = prediction)::INTEGER) AS accuracy
    FROM bayes_scores GROUP BY ALL
), texts AS (
    SELECT draw_seed, '(100) ' || string_agg(column_name, ', ' ORDER BY place) AS features
    FROM search_draws GROUP BY draw_seed
)
SELECT draw_seed, features, accuracy,
       row_number() OVER (ORDER BY round(accuracy, 9) DESC, draw_seed)::INTEGER AS place
FROM (SELECT draw_seed, avg(accuracy) AS accuracy FROM folds GROUP BY draw_seed) JOIN texts USING (draw_seed)
