SELECT row_number() OVER (ORDER BY fund_name, company_name NULLS LAST, nav_date, company_id NULLS LAST) AS line_number,
       fund_name, company_name, nav_date, company_id, valuation_amount, company_nav
FROM fact_company_nav_scaled
