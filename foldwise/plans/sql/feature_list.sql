SELECT run_id, n_features,
       CASE WHEN feature_names IS NOT NULL
            THEN '(' || n_features || ') ' || coalesce(list_aggregate(feature_names, 'string_agg', ', '), '')
       END AS features,
       coalesce(list_count(feature_names), 0)::INTEGER AS n_names,
       coalesce(len(feature_names) = n_features AND list_unique(feature_names) = n_features, false) AS is_whole
FROM (SELECT DISTINCT * FROM feature_draws)
