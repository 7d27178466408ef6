-- uses: spectra_cells
WITH totals AS (
    SELECT label, idx, count(*) AS n, sum(amount) AS amount FROM spectra_cells GROUP BY ALL
)
SELECT label, column_no, column_name,
       ln((n + 1) / (sum(n) OVER (PARTITION BY idx) + 2)) AS log_prior,
       ln((amount + 1) / sum(amount + 1) OVER (PARTITION BY label)) AS log_weight
FROM totals JOIN spectra_columns ON idx = column_no
