-- uses: feature_sweep
SELECT n_features, repeat_no,
       CASE WHEN n_features <= 100 THEN 1 ELSE 2 END AS attempt,
       * EXCLUDE (n_features, repeat_no)
FROM feature_sweep
