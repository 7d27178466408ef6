-- The AUC from the rank sum of the positive rows, tied scores sharing the mean of their ranks.
-- uses: logged_scores
WITH ranked AS (
    SELECT fit, label,
           (rank() OVER by_raw + count(*) OVER by_raw) / 2 AS raw_rank,
           (rank() OVER by_margin + count(*) OVER by_margin) / 2 AS margin_rank
    FROM logged_scores
    WINDOW by_raw AS (PARTITION BY fit ORDER BY round(raw_1, 6)),
           by_margin AS (PARTITION BY fit ORDER BY round(raw_1 - raw_0, 6))
), sums AS (
    SELECT fit, count(*) FILTER (label = 1) AS p, count(*) FILTER (label = 0) AS n,
           sum(raw_rank * label) AS raw_ranks, sum(margin_rank * label) AS margin_ranks
    FROM ranked GROUP BY fit
)
SELECT unnest(fit), p AS n_positive, n AS n_negative,
       (raw_ranks - p * (p + 1) / 2) / nullif(p * n, 0) AS auc_raw,
       (margin_ranks - p * (p + 1) / 2) / nullif(p * n, 0) AS auc_margin
FROM sums
