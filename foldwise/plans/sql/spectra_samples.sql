-- The usable lines of the first two classes.
-- uses: checked_spectra
WITH classes AS (
    SELECT class_name, (row_number() OVER (ORDER BY min(row_id)) - 1)::INTEGER AS label
    FROM checked_spectra
    WHERE fault IS NULL
    GROUP BY class_name
    QUALIFY label < 2
)
SELECT row_id, class_name, label, features
FROM checked_spectra JOIN classes USING (class_name)
WHERE fault IS NULL
