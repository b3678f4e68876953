SELECT * FROM report_lines_of(loaded_company_events, loaded_fund_events)
