WITH repeats AS (
    SELECT run_id, n_features, repeat_no,
           count(DISTINCT row_id) AS n_samples,
           count(DISTINCT fold_no) AS n_folds,
           count(DISTINCT (model_name, param_idx)) AS n_candidates
    FROM fold_predictions GROUP BY ALL
), scored AS (
    SELECT run_id, n_features, repeat_no, row_id,
           count(DISTINCT fold_no) AS in_folds,
           count(DISTINCT (model_name, param_idx)) AS by_candidates
    FROM fold_predictions GROUP BY ALL
)
SELECT *, n_overlapping + n_incomplete = 0 AS is_sound
FROM (SELECT repeats.*,
             count(*) FILTER (in_folds > 1) AS n_overlapping,
             count(*) FILTER (by_candidates < n_candidates) AS n_incomplete
      FROM repeats JOIN scored USING (run_id, n_features, repeat_no)
      GROUP BY ALL)
