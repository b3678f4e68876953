WITH RECURSIVE aliases AS (
    SELECT DISTINCT upper(company_id) AS id, upper(company_name) AS name
    FROM stage_company_events
    WHERE company_id IS NOT NULL
),
reach(company_id, other) AS (
    SELECT id, id FROM aliases
    UNION
    SELECT company_id, b.id FROM reach JOIN aliases a ON a.id = other JOIN aliases b ON b.name = a.name
)
SELECT company_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY company_id
