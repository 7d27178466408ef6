-- uses: planned_fits
SELECT run_id,
       count(model_name) AS n_planned,
       count(fit_seconds) AS n_done,
       coalesce(sum(fit_seconds), 0) AS spent_seconds,
       CASE WHEN n_done = n_planned THEN 'finished' WHEN n_done = 0 THEN 'not_started' ELSE 'partial' END AS status
FROM study_runs LEFT JOIN planned_fits USING (run_id)
GROUP BY run_id
