-- Each logged prediction that can be evaluated, once.
SELECT DISTINCT *, label = prediction AS is_right
FROM fold_predictions
WHERE label IN (0, 1) AND prediction IN (0, 1) AND isfinite(raw_0) AND isfinite(raw_1)
