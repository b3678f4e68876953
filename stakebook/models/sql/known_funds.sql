SELECT * FROM dim_funds WHERE fund_key <> '_UNKNOWN'
