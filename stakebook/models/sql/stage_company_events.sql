SELECT * EXCLUDE (fund_size) FROM staged_rows(company_extract)
