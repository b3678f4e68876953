SELECT DISTINCT ON (event_id) * FROM staged_rows(company_feed)
