SELECT fund_name, company_id, nav_date, valuation_date AS report_date, valuation_amount, exact_share AS company_nav
FROM exact_shares_of(month_end_lines)
