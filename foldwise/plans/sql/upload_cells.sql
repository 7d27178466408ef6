-- Each cell of a well-formed data line, with its number if it is a finite decimal.
-- uses: upload_fields
SELECT *,
       cell IN ('', 'NA', 'NaN') AS is_missing,
       CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(trim(cell) AS DOUBLE))
            THEN try_cast(trim(cell) AS DOUBLE) END AS amount
FROM (SELECT file_id, line_no, unnest(range(len(fields))) AS column_no, unnest(header) AS column_name,
             unnest(fields) AS cell
      FROM upload_fields
      WHERE NOT is_header AND len(fields) = len(header))
