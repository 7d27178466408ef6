-- uses: checked_spectra
SELECT coalesce(fault, 'accepted') AS status,
       CASE WHEN fault IS NULL THEN class_name END AS class_name,
       count(*) AS n_lines,
       min(row_id) AS first_row_id,
       sum(list_sum(features)) FILTER (fault IS NULL) AS feature_sum
FROM checked_spectra
GROUP BY 1, 2
