SELECT fund_name, nav_date, nav AS fund_nav, count(company_nav) AS company_count, sum(company_nav) AS allocated_nav,
       allocated_nav - nav AS difference,
       CASE WHEN difference IS NULL THEN 'unallocated'
            WHEN difference = 0 THEN 'exact'
            WHEN abs(difference) * 200 <= company_count THEN 'rounding'
            ELSE 'mismatch' END AS status
FROM fact_company_nav_scaled
JOIN fact_fund_nav USING (fund_name, nav_date)
GROUP BY 1, 2, 3
