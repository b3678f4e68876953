-- DuckDB's edit distance counts bytes, so one edit is spelled out here by code points.
WITH orphans AS (
    SELECT upper(e.fund_name) AS name, count(*) AS row_count
    FROM stage_company_events e
    WHERE e.fund_name IS NOT NULL AND upper(e.fund_name) NOT IN (SELECT fund_name FROM known_funds)
    GROUP BY 1
),
candidates AS (
    SELECT name, fund_name, fund_key
    FROM orphans
    JOIN known_funds ON length(fund_name) BETWEEN length(name) - 1 AND length(name) + 1
    WHERE list_bool_or([
        left(name, kept) = left(fund_name, kept)
            AND (substr(name, kept + 2) IN (substr(fund_name, kept + 1), substr(fund_name, kept + 2))
                 OR substr(name, kept + 1) = substr(fund_name, kept + 2))
        FOR kept IN generate_series(0, length(name))
    ])
)
SELECT name AS fund_name, row_count, count(fund_key) AS candidate_count,
       min(c.fund_name) AS suggested_name, arg_min(fund_key, c.fund_name) AS suggested_key
FROM orphans
LEFT JOIN candidates c USING (name)
GROUP BY 1, 2
