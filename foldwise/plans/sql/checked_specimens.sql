-- Every specimen with the first fault of its features, if it has one.
SELECT *,
       CASE WHEN features IS NULL THEN 'no_features'
            WHEN len(features) <> 64 THEN 'wrong_width'
            WHEN len(list_filter(features, lambda x: isfinite(x))) < 64 THEN 'not_finite'
            WHEN list_min(features) < 0 THEN 'negative'
       END AS fault
FROM specimens
