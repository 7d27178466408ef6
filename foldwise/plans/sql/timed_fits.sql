-- Each logged fit that has a usable time, once.
SELECT DISTINCT * FROM fit_log WHERE isfinite(fit_seconds) AND fit_seconds >= 0
