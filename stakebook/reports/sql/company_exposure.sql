SELECT company_id, c.company_name, nav_date, count(DISTINCT fund_name) AS fund_count, sum(company_nav) AS exposure,
       first(fund_name ORDER BY company_nav DESC, fund_name) AS largest_fund,
       rank() OVER (PARTITION BY nav_date ORDER BY exposure DESC) AS exposure_rank
FROM fact_company_nav_scaled
JOIN known_companies c USING (company_id)
WHERE company_nav IS NOT NULL
GROUP BY 1, 2, 3
