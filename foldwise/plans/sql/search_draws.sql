-- Twenty draws of 100 columns, with each column's place in its draw.
SELECT draw_seed, column_no, column_name,
       row_number() OVER (PARTITION BY draw_seed ORDER BY md5(draw_seed || ':100:' || column_no)) AS place
FROM (SELECT *, unnest(range(42, 62))::INTEGER AS draw_seed FROM spectra_columns WHERE column_name <> 'Class')
QUALIFY place <= 100
