-- Template: the scaled company NAV fact from report lines.
SELECT md5(fund_name) AS fund_key, coalesce(md5(company_id), '_UNKNOWN') AS company_key,
       md5(nav_date::varchar) AS nav_date_key,
       fund_name, company_id, company_name, nav_date, scale_to_fund, valuation_amount, exact_share AS company_nav,
       rank() OVER (PARTITION BY fund_name, company_id ORDER BY nav_date DESC) = 1 AS is_current_company
FROM exact_shares_of($1)
WHERE nav_date IS NOT NULL
