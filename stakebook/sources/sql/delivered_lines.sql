-- The non-empty lines of each delivered file, numbered from 1. A well-formed line has its unquoted fields.
WITH split AS (
    SELECT file_id,
           list_filter(regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'), lambda l: l <> '')
               AS lines
    FROM extract_files
),
numbered AS (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split)
SELECT file_id, number,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN
           [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",][^,]*|),', 1)]
       END AS fields
FROM numbered
