-- Per label and feature: what naive Bayes needs to know of all the samples.
-- uses: specimen_cells
SELECT label, idx AS feature_idx,
       count(*) AS n_label,
       sum(count(*)) OVER (PARTITION BY idx) AS n_all,
       sum(amount) AS feature_sum,
       sum(sum(amount)) OVER (PARTITION BY label) AS label_sum
FROM specimen_cells
GROUP BY label, idx
