SELECT * FROM report_lines_of(all_company_events, all_fund_events)
