SELECT * FROM staged_rows(load_company_files)
