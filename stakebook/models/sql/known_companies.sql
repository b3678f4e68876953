SELECT * FROM dim_company WHERE company_key <> '_UNKNOWN'
