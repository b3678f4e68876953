SELECT DISTINCT ON (fund_name, company_id, valuation_date)
       fund_name, company_id, company_name, valuation_date AS nav_date, asof_date, ownership_pct, valuation_amount,
       exact_share AS company_nav,
       rank() OVER (PARTITION BY fund_name, company_id ORDER BY valuation_date DESC) = 1 AS is_current_company
FROM exact_shares_of(ownership_pairs)
ORDER BY asof_date DESC
