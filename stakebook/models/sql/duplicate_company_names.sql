SELECT company_id, count(company_name) AS name_variants
FROM (SELECT DISTINCT company_id, company_name FROM company_extract)
GROUP BY company_id
HAVING name_variants > 1
