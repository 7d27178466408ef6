SELECT started_at::DATE AS fit_day, model_name,
       count(*) AS n_fits,
       count(*) - count(timed) AS n_untimed,
       count(*) FILTER (logged_at > started_at + INTERVAL 24 HOURS) AS n_late,
       sum(timed) AS total_seconds,
       avg(timed) AS mean_seconds,
       max(timed) AS max_seconds
FROM (SELECT DISTINCT *, CASE WHEN isfinite(fit_seconds) AND fit_seconds >= 0 THEN fit_seconds END AS timed
      FROM fit_log)
GROUP BY ALL
