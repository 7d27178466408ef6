-- uses: timed_fits
WITH repeats AS (
    SELECT run_id, n_features, model_name, repeat_no,
           count(*) AS n, sum(fit_seconds) / count(DISTINCT fold_no) AS per_fold
    FROM timed_fits GROUP BY ALL
), models AS (
    SELECT run_id, n_features, model_name,
           sum(n)::BIGINT AS n_fits,
           list(per_fold ORDER BY repeat_no) AS t4,
           avg(per_fold) AS t5_mean,
           CASE WHEN stddev_pop(per_fold) < 1e-9 THEN 0 ELSE stddev_pop(per_fold) END AS t5_std
    FROM repeats GROUP BY ALL
)
SELECT *,
       array_to_string(list_transform([t5_mean, t5_std], lambda x:
           regexp_replace(printf('%.9e', x)::DECIMAL(38, 20)::VARCHAR, '(\.[0-9]+?)0*$', '\1')), ' (± ') || ')' AS t5
FROM models
