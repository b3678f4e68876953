SELECT * FROM (VALUES
    ('dim_date', 1, (SELECT count(*) FROM dim_date)),
    ('dim_funds', 1, (SELECT count(*) FROM dim_funds)),
    ('dim_company', 1, (SELECT count(*) FROM dim_company)),
    ('fact_fund_nav', 1, (SELECT count(*) FROM fact_fund_nav)),
    ('fact_company_nav_owned', 2, (SELECT count(*) FROM fact_company_nav_owned)),
    ('fact_company_nav_scaled', 2, (SELECT count(*) FROM fact_company_nav_scaled)),
    ('fact_company_nav_compared', 2, (SELECT count(*) FROM fact_company_nav_compared))
) models(model, built_in_run, row_count)
