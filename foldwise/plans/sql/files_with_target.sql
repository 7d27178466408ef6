-- The files whose header has exactly one class column and at least one other.
-- uses: upload_fields
SELECT file_id
FROM upload_fields
WHERE is_header AND len(header) > 1 AND len(list_filter(header, lambda field: field = 'Class')) = 1
