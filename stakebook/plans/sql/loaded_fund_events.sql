SELECT * FROM staged_rows(load_fund_files)
