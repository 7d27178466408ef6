-- The columns drawn for each feature count, with their places in the draw.
SELECT n_features, column_no,
       row_number() OVER (
           PARTITION BY n_features ORDER BY md5('42:' || n_features || ':' || column_no), column_no
       ) AS place
FROM (SELECT column_no, unnest([10, 50, 100, 500, 1000, 5000, 10000]) AS n_features
      FROM spectra_columns WHERE column_name <> 'Class')
QUALIFY place <= n_features
