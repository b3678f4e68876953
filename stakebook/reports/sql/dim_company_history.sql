WITH days AS (
    SELECT upper(company_id) AS company_id, transaction_date AS day, max(COLUMNS(['company_name', 'sector']))
    FROM stage_company_events
    WHERE company_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY 1, 2
),
filled AS (
    SELECT d.company_id, d.day, arg_max(o.company_name, o.day) AS company_name, arg_max(o.sector, o.day) AS sector
    FROM days d
    JOIN days o ON o.company_id = d.company_id AND o.day <= d.day
    GROUP BY 1, 2
),
runs AS (
    SELECT company_id, company_name, sector, min(day) AS valid_from, valid_to
    FROM (SELECT *, (SELECT min(o.day) FROM filled o
                     WHERE o.company_id = d.company_id AND o.day > d.day
                       AND [o.company_name, o.sector] IS DISTINCT FROM [d.company_name, d.sector]) AS valid_to
          FROM filled d)
    GROUP BY ALL
)
SELECT company_id, (rank() OVER (PARTITION BY company_id ORDER BY valid_from))::int AS version,
       company_name, sector, valid_from, valid_to, valid_to IS NULL AS is_current
FROM runs
