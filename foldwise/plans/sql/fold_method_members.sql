-- The fits of ten repeats under each way of making folds.
-- uses: specimen_samples
WITH hashed AS (
    SELECT *, md5('42:' || repeat_no || ':' || row_id) AS digest
    FROM (SELECT unnest(range(10)) AS repeat_no, row_id, label FROM specimen_samples)
), placed AS (
    SELECT *, 'stratified' AS method, (row_number() OVER (PARTITION BY repeat_no, label ORDER BY digest) - 1) % 5 AS own
    FROM hashed
    UNION ALL
    SELECT *, 'random', ('0x' || digest[1:12])::BIGINT % 5 FROM hashed
)
SELECT {method: method, repeat_no: repeat_no, fold_no: fold_no, smoothing: 1} AS fit,
       row_id, label, own <> fold_no AS is_training
FROM (SELECT *, unnest(range(5)) AS fold_no FROM placed)
