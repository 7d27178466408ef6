-- uses: specimen_samples, stratified_folds
WITH dealt AS (SELECT * FROM stratified_folds JOIN specimen_samples USING (row_id, label))
SELECT own.repeat_no, own.fold_no,
       count(DISTINCT own.row_id) AS n_samples,
       count(DISTINCT own.row_id) FILTER (twin.label = own.label) AS n_leaked,
       count(DISTINCT own.row_id) FILTER (twin.label <> own.label) AS n_contradicted
FROM dealt own
LEFT JOIN dealt twin
    ON twin.repeat_no = own.repeat_no AND twin.features = own.features AND twin.fold_no <> own.fold_no
GROUP BY ALL
