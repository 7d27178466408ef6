-- One row per sample and feature.
-- uses: specimen_samples
SELECT row_id, label, unnest(range(64))::INTEGER AS idx, unnest(features) AS amount
FROM specimen_samples
