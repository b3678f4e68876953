SELECT * FROM report_lines_of(stage_company_events, stage_fund_events)
