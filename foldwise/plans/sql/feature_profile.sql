-- uses: spectra_cells
SELECT column_no, label, column_name,
       count(*) AS n_samples,
       count(*) FILTER (amount = 0) AS n_zero,
       avg(amount) AS mean_value,
       stddev_pop(amount) AS std_value,
       max(amount) AS max_value
FROM spectra_cells JOIN spectra_columns ON idx = column_no
GROUP BY ALL
