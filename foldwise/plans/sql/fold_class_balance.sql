-- uses: valid_predictions
SELECT *,
       n_label_1 / (n_label_0 + n_label_1) AS share_1,
       sum(n_label_1) OVER whole / sum(n_label_0 + n_label_1) OVER whole AS overall_share_1,
       least(n_label_0, n_label_1) = 0 AS lacks_class
FROM (SELECT run_id, n_features, repeat_no, fold_no,
             count(DISTINCT row_id) FILTER (label = 0) AS n_label_0,
             count(DISTINCT row_id) FILTER (label = 1) AS n_label_1
      FROM valid_predictions GROUP BY ALL)
WINDOW whole AS (PARTITION BY run_id, n_features, repeat_no)
