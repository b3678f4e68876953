SELECT * FROM (VALUES
    ('stage_fund_events', 'bronze', 'view', (SELECT count(*) FROM stage_fund_events)),
    ('stage_company_events', 'bronze', 'view', (SELECT count(*) FROM stage_company_events)),
    ('duplicate_company_names', 'bronze', 'view', (SELECT count(*) FROM duplicate_company_names)),
    ('fund_events_checked', 'silver', 'view', (SELECT count(*) FROM fund_events_checked)),
    ('company_valuations', 'silver', 'view', (SELECT count(*) FROM company_valuations)),
    ('fund_ownership', 'silver', 'view', (SELECT count(*) FROM fund_ownership)),
    ('dim_date', 'gold', 'table', (SELECT count(*) FROM dim_date)),
    ('dim_funds', 'gold', 'table', (SELECT count(*) FROM dim_funds)),
    ('dim_company', 'gold', 'table', (SELECT count(*) FROM dim_company)),
    ('fact_fund_nav', 'gold', 'table', (SELECT count(*) FROM fact_fund_nav)),
    ('fact_company_nav_owned', 'gold', 'table', (SELECT count(*) FROM fact_company_nav_owned)),
    ('fact_company_nav_scaled', 'gold', 'table', (SELECT count(*) FROM fact_company_nav_scaled)),
    ('fact_company_nav_compared', 'gold', 'table', (SELECT count(*) FROM fact_company_nav_compared))
) models(model, layer, kind, row_count)
