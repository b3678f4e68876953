SELECT file_id, extract_kind, [nullif(f, '') FOR f IN fields] AS fields
FROM delivered_lines
JOIN delivered_files USING (file_id)
WHERE status = 'loaded' AND number > 1 AND len(fields) = width
