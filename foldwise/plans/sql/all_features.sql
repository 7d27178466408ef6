-- All 64 specimen features for each fit in the relation `members`.
SELECT fit, unnest(range(64)) AS idx FROM (SELECT DISTINCT fit FROM members)
