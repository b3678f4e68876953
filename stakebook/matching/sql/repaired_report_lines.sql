SELECT * FROM report_lines_of(repaired_company_events, stage_fund_events)
