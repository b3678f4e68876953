SELECT * FROM company_dimension_of(stage_company_events)
