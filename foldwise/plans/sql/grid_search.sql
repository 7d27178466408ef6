-- uses: specimen_cells AS cells, grid_search_members AS members, all_features AS used
-- uses: bayes_scores AS scored, scored_metrics
WITH means AS (
    SELECT fit.param_idx, metric, fit.smoothing, avg(amount) AS mean_value
    FROM scored_metrics
    UNPIVOT (amount FOR metric IN (auc, specificity, weighted_precision, weighted_recall, accuracy, f1))
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY metric ORDER BY round(mean_value, 9) DESC, param_idx) = 1 AS is_best
FROM means
