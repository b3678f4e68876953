SELECT fund_key, company_key, date_key AS nav_date_key, fund_name, company_id, l.company_name,
       valuation_date AS nav_date, ownership_pct, valuation_amount, exact_share AS company_nav_m1,
       scale_to_fund, company_nav_m2,
       rank() OVER (PARTITION BY fund_name, company_id ORDER BY valuation_date DESC) = 1 AS is_current_company
FROM exact_shares_of(compared_lines) l
LEFT JOIN known_funds USING (fund_name)
LEFT JOIN known_companies USING (company_id)
LEFT JOIN dim_date ON date = valuation_date
