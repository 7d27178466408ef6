-- The specimens that can be trained on.
-- uses: checked_specimens, specimen_classes
SELECT row_id, label, features
FROM checked_specimens JOIN specimen_classes USING (class_name)
WHERE fault IS NULL
