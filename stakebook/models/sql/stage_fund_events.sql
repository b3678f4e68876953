SELECT * EXCLUDE (company_id, company_name) FROM staged_rows(fund_extract)
