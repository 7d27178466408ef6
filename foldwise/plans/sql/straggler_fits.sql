-- uses: timed_fits
SELECT run_id, n_features, repeat_no, model_name, param_idx, fold_no, fit_seconds,
       median(fit_seconds) OVER (PARTITION BY run_id, n_features, repeat_no, model_name, param_idx) AS median_seconds,
       fit_seconds - median_seconds AS lost_seconds
FROM timed_fits
QUALIFY round(fit_seconds / nullif(median_seconds, 0), 9) > 3
