-- The confusion counts and six metrics of each fit in the relation scored (fit, label, raw_1, prediction).
WITH counts AS (
    SELECT fit,
           count(*) FILTER (label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (label = 1 AND prediction = 0) AS fn,
           count(*) FILTER (label = 0 AND prediction = 0) AS tn,
           tp + fn AS p,
           tn + fp AS n,
           sum(mean_rank) FILTER (label = 1) AS positive_ranks
    FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
          FROM scored WINDOW rising AS (PARTITION BY fit ORDER BY round(raw_1, 6)))
    GROUP BY fit
)
SELECT fit, tp, fp, fn, tn,
       (positive_ranks - p * (p + 1) / 2) / nullif(p * n, 0) AS auc,
       1 - fn / nullif(p, 0) AS specificity,
       (p * coalesce(tp / nullif(tp + fp, 0), 0) + n * coalesce(tn / nullif(tn + fn, 0), 0)) / (p + n)
           AS weighted_precision,
       (p * coalesce(tp / nullif(p, 0), 0) + n * coalesce(tn / nullif(n, 0), 0)) / (p + n) AS weighted_recall,
       (tp + tn) / (p + n) AS accuracy,
       (p * coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)
           + n * coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0)) / (p + n) AS f1
FROM counts
