-- uses: spectra_cells, spectra_draws
SELECT n_features, row_id, label,
       arg_min(amount, place) AS first_value,
       arg_max(amount, place) AS last_value,
       sum(amount * place) AS weighted_sum
FROM spectra_cells JOIN spectra_draws ON idx = column_no
GROUP BY ALL
