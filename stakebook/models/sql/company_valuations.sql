SELECT * FROM valuations_of(stage_company_events)
