-- uses: specimen_cells AS cells, nested_cv_members AS members, all_features AS used, bayes_scores
WITH fits AS (
    SELECT unnest(fit), count(*) AS n, avg((label = prediction)::INTEGER) AS accuracy
    FROM bayes_scores GROUP BY fit
)
SELECT fold_no, param_idx, smoothing,
       avg(accuracy) FILTER (inner_fold >= 0) AS inner_accuracy,
       max(n) FILTER (inner_fold < 0) AS n_validation,
       max(accuracy) FILTER (inner_fold < 0) AS outer_accuracy
FROM fits
GROUP BY fold_no, param_idx, smoothing
QUALIFY row_number() OVER (PARTITION BY fold_no ORDER BY round(inner_accuracy, 9) DESC, param_idx) = 1
