-- uses: specimen_samples
SELECT row_id, label::DOUBLE AS label, features FROM specimen_samples
