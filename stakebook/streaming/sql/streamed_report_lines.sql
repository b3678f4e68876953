SELECT * FROM report_lines_of(company_messages, fund_messages)
