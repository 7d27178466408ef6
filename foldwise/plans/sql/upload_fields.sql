-- Each distinct non-empty line with its fields (null if badly quoted) and those of its file's header.
WITH split AS (
    SELECT file_id, line_no,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
               list_transform(
                   regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1),
                   lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END)
           END AS fields
    FROM (SELECT DISTINCT * FROM upload_lines WHERE line_text <> '')
)
SELECT *, first_value(fields) OVER in_order AS header, row_number() OVER in_order = 1 AS is_header
FROM split
WINDOW in_order AS (PARTITION BY file_id ORDER BY line_no)
