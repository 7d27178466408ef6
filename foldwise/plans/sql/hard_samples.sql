-- uses: valid_predictions
SELECT run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY error_rate DESC, n_wrong DESC, row_id)::INTEGER AS place,
       * EXCLUDE (run_id)
FROM (SELECT run_id, row_id,
             count(*) AS n_scored,
             count(*) FILTER (NOT is_right) AS n_wrong,
             n_wrong / n_scored AS error_rate,
             count(DISTINCT model_name) FILTER (NOT is_right) AS n_models_wrong
      FROM valid_predictions GROUP BY run_id, row_id)
WHERE n_wrong > 0
QUALIFY place <= 10
