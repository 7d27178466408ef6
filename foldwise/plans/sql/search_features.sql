-- The drawn features of each fit in the relation `members`.
-- uses: search_draws
SELECT fit, column_no AS idx
FROM (SELECT DISTINCT fit FROM members) JOIN search_draws ON draw_seed = fit.draw_seed
