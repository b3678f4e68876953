-- Template: the company dimension from staged company events.
SELECT md5(upper(e.company_id)) AS company_key, upper(e.company_id) AS company_id,
       max(COLUMNS(['company_name', 'sector', 'country', 'region']))
FROM $1 e
WHERE e.company_id IS NOT NULL
GROUP BY 1, 2
UNION ALL BY NAME
SELECT '_UNKNOWN' AS company_key, 'UNKNOWN' AS company_id, 'UNKNOWN' AS company_name
