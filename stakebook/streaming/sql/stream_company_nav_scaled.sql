SELECT fund_name, company_id, company_name, nav_date, scale_to_fund, valuation_amount, company_nav
FROM scaled_fact_of(streamed_report_lines)
