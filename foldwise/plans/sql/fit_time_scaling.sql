-- uses: timed_fits
SELECT model_name, workers,
       count(*) AS n_fits,
       CASE WHEN count(DISTINCT n_features) > 1 THEN regr_slope(ln(fit_seconds), ln(n_features)) END AS slope,
       CASE WHEN slope IS NOT NULL THEN regr_intercept(ln(fit_seconds), ln(n_features)) END AS intercept,
       exp(intercept + slope * ln(10000)) AS seconds_at_10000
FROM timed_fits LEFT JOIN study_runs USING (run_id)
WHERE param_idx = 0 AND n_features > 0 AND fit_seconds > 0
GROUP BY model_name, workers
