SELECT * FROM stage_fund_events UNION ALL BY NAME SELECT * FROM fund_messages
