-- uses: checked_spectra, spectra_samples
SELECT row_id,
       coalesce(line.fault, CASE WHEN kept.label IS NULL THEN 'extra_class' ELSE 'ok' END) AS status,
       kept.class_name,
       kept.label,
       list_sum(kept.features) AS feature_sum
FROM checked_spectra line LEFT JOIN spectra_samples kept USING (row_id)
