-- Every line of the wide CSV with its class, its features and its first fault, if it has one.
WITH split AS (
    SELECT row_id, string_split(line_text, ',') AS fields FROM spectra_lines
), parsed AS (
    SELECT row_id, len(fields) AS n_fields, fields[-1] AS class_name,
           list_transform(fields[:-2], lambda cell:
               CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    THEN try_cast(trim(cell) AS DOUBLE) END) AS features
    FROM split
)
SELECT row_id, class_name, features,
       CASE WHEN n_fields <> (SELECT count(*) FROM spectra_columns) THEN 'wrong_width'
            WHEN len(list_filter(features, lambda x: isfinite(x))) < len(features) THEN 'bad_number'
            WHEN list_min(features) < 0 THEN 'negative'
            WHEN class_name = '' THEN 'no_class'
       END AS fault
FROM parsed
