-- uses: model_leaderboard
SELECT n_features, metric, model_name, n_contests, mean_rank,
       12 * n_contests / (4 * 5) * (sum(mean_rank * mean_rank) OVER contest - 4 * 5 * 5 / 4) AS friedman,
       mean_rank - min(mean_rank) OVER contest AS rank_gap,
       2.569 * sqrt(4 * 5 / (6 * n_contests)) AS critical_difference,
       friedman > 7.815 AND rank_gap > critical_difference AS is_behind
FROM model_leaderboard
WINDOW contest AS (PARTITION BY n_features, metric)
