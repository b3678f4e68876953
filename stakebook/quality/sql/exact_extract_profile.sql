-- The extract profile with the true number of distinct values, which the job only estimates.
SELECT dataset, column_name, count(*) AS row_count, count(*) - count(raw_value) AS null_count,
       count(*) FILTER (regexp_full_match(raw_value, ' *')) AS blank_count,
       count(*) FILTER (trim(raw_value, ' ') NOT IN ('', raw_value)) AS padded_count,
       max(length(raw_value))::int AS max_length, count(DISTINCT raw_value) AS distinct_values
FROM raw_values
GROUP BY ALL
