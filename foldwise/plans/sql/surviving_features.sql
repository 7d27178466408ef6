-- The columns that each fold has left after each step of the elimination, as the features of a fit.
-- uses: spectra_cells AS cells, spectra_splits
WITH RECURSIVE kept AS (
    SELECT 0 AS step, fold_no, idx,
           sum(amount) FILTER (label = 0) + 1 AS mass_0,
           sum(amount) FILTER (label = 1) + 1 AS mass_1
    FROM spectra_splits JOIN cells USING (row_id, label)
    WHERE repeat_no = 0 AND is_training
    GROUP BY ALL
    UNION ALL
    SELECT step + 1, fold_no, idx, mass_0, mass_1
    FROM (SELECT *,
                 ln(mass_0 / sum(mass_0) OVER (PARTITION BY fold_no)) AS w0,
                 ln(mass_1 / sum(mass_1) OVER (PARTITION BY fold_no)) AS w1
          FROM kept)
    QUALIFY row_number() OVER (PARTITION BY fold_no ORDER BY (exp(w1) - exp(w0)) * (w1 - w0) DESC, idx)
        <= [10000, 5000, 1000, 500, 100, 50, 10][step + 1]
)
SELECT {n_features: [10000, 5000, 1000, 500, 100, 50, 10][step], repeat_no: 0, fold_no: fold_no, smoothing: 1}
           AS fit,
       idx
FROM kept
WHERE step > 0
