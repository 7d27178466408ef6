-- uses: timed_fits
SELECT n_features,
       count(*) AS n_steps,
       avg(draw) AS draw_seconds,
       avg(build) AS build_seconds,
       avg(fit) AS fit_seconds,
       fit_seconds / nullif(draw_seconds + build_seconds + fit_seconds, 0) AS fit_share
FROM (SELECT DISTINCT run_id, n_features, draw_seconds AS draw, build_seconds AS build FROM feature_draws)
JOIN (SELECT run_id, n_features, sum(fit_seconds) AS fit FROM timed_fits GROUP BY ALL) USING (run_id, n_features)
WHERE isfinite(draw) AND draw >= 0 AND isfinite(build) AND build >= 0
GROUP BY n_features
