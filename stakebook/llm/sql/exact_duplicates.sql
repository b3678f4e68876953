SELECT
    doc_id,
    first(doc_id) OVER (PARTITION BY normalized ORDER BY length(whole) DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY normalized) AS group_size,
    doc_id = keep_id AS kept,
    sha256(normalized) AS text_sha256
FROM (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS normalized
    FROM documents
)
