-- Naive Bayes, trained and applied once per fit. It reads the relations
--   cells (row_id, idx, amount),
--   members (fit, row_id, label, is_training), where `fit` is a struct that includes `smoothing`,
--   used (fit, idx), the features of each fit.
WITH numbered AS (
    SELECT fit, row_number() OVER (ORDER BY fit) AS fit_no, fit.smoothing::DOUBLE AS s
    FROM (SELECT DISTINCT fit FROM members)
), parts AS (
    SELECT fit_no, s, row_id, label, is_training FROM members JOIN numbered USING (fit)
), chosen AS (
    SELECT fit_no, s, idx, unnest([0, 1]) AS label FROM used JOIN numbered USING (fit)
), priors AS (
    SELECT fit_no,
           ln((count(*) FILTER (label = 0) + s) / (count(*) + 2 * s)) AS prior_0,
           ln((count(*) FILTER (label = 1) + s) / (count(*) + 2 * s)) AS prior_1
    FROM parts WHERE is_training GROUP BY fit_no, s
), sums AS (
    SELECT fit_no, label, idx, sum(amount) AS amount
    FROM parts JOIN cells USING (row_id, label)
    WHERE is_training AND amount > 0
    GROUP BY ALL
), weights AS (
    SELECT fit_no, idx, label AS for_label,
           ln((coalesce(amount, 0) + s) / sum(coalesce(amount, 0) + s) OVER (PARTITION BY fit_no, label)) AS w
    FROM chosen LEFT JOIN sums USING (fit_no, label, idx)
), evidence AS (
    SELECT fit_no, row_id,
           sum(amount * w) FILTER (for_label = 0) AS sum_0,
           sum(amount * w) FILTER (for_label = 1) AS sum_1
    FROM parts JOIN cells USING (row_id) JOIN weights USING (fit_no, idx)
    WHERE NOT is_training AND amount > 0
    GROUP BY ALL
)
SELECT fit, row_id, label,
       prior_0 + coalesce(sum_0, 0) AS raw_0,
       prior_1 + coalesce(sum_1, 0) AS raw_1,
       (raw_1 > raw_0)::INTEGER AS prediction
FROM parts JOIN numbered USING (fit_no) JOIN priors USING (fit_no) LEFT JOIN evidence USING (fit_no, row_id)
WHERE NOT is_training
