-- uses: metrics_by_repeat
WITH entries AS (
    SELECT n_features, metric, model_name, mean_value,
           rank() OVER (contest ORDER BY round(mean_value, 9) DESC) - 1 AS n_higher,
           rank() OVER (contest ORDER BY round(mean_value, 9)) - 1 AS n_lower
    FROM metrics_by_repeat
    WHERE model_name IN ('naive_bayes', 'random_forest', 'linear_svm', 'perceptron')
    WINDOW contest AS (PARTITION BY run_id, n_features, metric)
    QUALIFY count(*) OVER contest = 4
)
SELECT n_features, metric, model_name,
       count(*) AS n_contests,
       avg(mean_value) AS mean_value,
       avg((1 + n_higher + 4 - n_lower) / 2) AS mean_rank,
       count(*) FILTER (n_higher = 0) AS n_wins
FROM entries
GROUP BY ALL
