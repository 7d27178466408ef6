-- uses: specimen_cells AS cells, fold_method_members AS members, all_features AS used
-- uses: bayes_scores AS scored, scored_metrics
WITH folds AS (
    SELECT fit.method, fit.repeat_no, metric, amount
    FROM scored_metrics
    UNPIVOT (amount FOR metric IN (auc, specificity, weighted_precision, weighted_recall, accuracy, f1))
), repeats AS (
    SELECT method, repeat_no, metric, avg(amount) AS amount FROM folds GROUP BY ALL
)
SELECT *
FROM (SELECT method, metric, avg(amount) AS mean_value, stddev_pop(amount) AS fold_std FROM folds GROUP BY ALL)
JOIN (SELECT method, metric, stddev_pop(amount) AS repeat_std FROM repeats GROUP BY ALL) USING (method, metric)
