SELECT coalesce(COLUMNS(['fund_key', 'company_key']), '_UNKNOWN'), coalesce(date_key, '_UNKNOWN') AS nav_date_key,
       fund_name, company_id, p.company_name, valuation_date AS nav_date, ownership_pct, valuation_amount,
       exact_share AS company_nav,
       rank() OVER (PARTITION BY fund_name, company_id ORDER BY valuation_date DESC) = 1 AS is_current_company
FROM exact_shares_of(ownership_pairs) p
LEFT JOIN known_funds USING (fund_name)
LEFT JOIN known_companies USING (company_id)
LEFT JOIN dim_date ON date = valuation_date
