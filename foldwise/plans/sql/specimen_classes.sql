-- The first two classes among the usable specimens, with their labels.
-- uses: checked_specimens
SELECT class_name, (row_number() OVER (ORDER BY min(row_id)) - 1)::INTEGER AS label
FROM checked_specimens
WHERE fault IS NULL AND class_name <> ''
GROUP BY class_name
QUALIFY label < 2
