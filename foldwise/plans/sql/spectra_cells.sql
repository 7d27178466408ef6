-- One row per sample and feature.
-- uses: spectra_samples
SELECT row_id, label, unnest(range(len(features))) AS idx, unnest(features) AS amount
FROM spectra_samples
