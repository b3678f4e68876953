SELECT fund_name, nav_date, (row_number() OVER by_size)::int AS holding_rank, company_id, company_name, company_nav,
       company_nav::double / nullif(nav, 0)::double AS weight,
       (sum(company_nav) OVER by_size)::double / nullif(nav, 0)::double AS cumulative_weight
FROM fact_company_nav_scaled
JOIN fact_fund_nav USING (fund_name, nav_date)
WHERE company_nav IS NOT NULL AND company_id <> '0'
WINDOW by_size AS (PARTITION BY fund_name, nav_date ORDER BY company_nav DESC, company_id)
QUALIFY holding_rank <= 5
