-- uses: specimen_samples, specimen_splits
SELECT fold_no,
       CASE WHEN is_training THEN 'train' ELSE 'validation' END AS split_name,
       label,
       count(*) AS n_rows,
       min(row_id) AS first_row_id,
       sum(list_sum(features)) AS feature_sum
FROM specimen_splits JOIN specimen_samples USING (row_id, label)
WHERE repeat_no = 0
GROUP BY ALL
