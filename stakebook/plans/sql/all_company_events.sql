SELECT * FROM stage_company_events UNION ALL BY NAME SELECT * FROM company_messages
