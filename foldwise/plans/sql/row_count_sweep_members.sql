-- One fit per percentage and fold, trained on the first rows of each label.
-- uses: specimen_splits
WITH ranked AS (
    SELECT *, row_number() OVER (part ORDER BY row_id) AS place, count(*) OVER part AS n
    FROM specimen_splits
    WHERE repeat_no = 0
    WINDOW part AS (PARTITION BY fold_no, label, is_training)
)
SELECT {train_percent: train_percent, fold_no: fold_no, smoothing: 1} AS fit, row_id, label, is_training
FROM (SELECT *, unnest([1, 5, 10, 25, 50, 100]) AS train_percent FROM ranked)
WHERE NOT is_training OR place <= (n * train_percent + 99) // 100
