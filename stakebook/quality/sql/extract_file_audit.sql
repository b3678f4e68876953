SELECT file_id, file_name, status, record_count, loaded_count, record_count - loaded_count AS rejected_count, repeat_of
FROM (
    SELECT *,
           (SELECT count(*) FROM delivered_lines l WHERE l.file_id = f.file_id AND number > 1) AS record_count,
           (SELECT count(*) FROM accepted_lines l WHERE l.file_id = f.file_id) AS loaded_count,
           (SELECT min(e.file_id) FROM extract_files e
            WHERE e.file_id < f.file_id AND e.extract_kind = f.extract_kind
              AND e.csv_text = f.csv_text AND e.csv_text <> '') AS repeat_of
    FROM delivered_files f
)
