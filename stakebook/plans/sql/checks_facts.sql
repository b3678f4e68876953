SELECT dataset, column_name, check_name, 'warn' AS severity, failures FROM (VALUES
    ('fact_fund_nav', 'fund_key', 'not_null',
        (SELECT count(*) - count(fund_key) FROM fact_fund_nav)),
    ('fact_fund_nav', 'fund_key', 'relationships',
        (SELECT count(*) FROM fact_fund_nav WHERE fund_key NOT IN (SELECT fund_key FROM dim_funds))),
    ('fact_fund_nav', 'nav_date_key', 'not_null',
        (SELECT count(*) - count(nav_date_key) FROM fact_fund_nav)),
    ('fact_fund_nav', 'nav_date_key', 'relationships',
        (SELECT count(*) FROM fact_fund_nav WHERE nav_date_key NOT IN (SELECT date_key FROM dim_date))),
    ('fact_fund_nav', 'fund_key,nav_date_key', 'unique_combination',
        (SELECT count(*) FROM (SELECT fund_key, nav_date_key FROM fact_fund_nav
                               GROUP BY ALL HAVING count(*) > 1))),
    ('fact_company_nav_owned', 'fund_key', 'not_null',
        (SELECT count(*) - count(fund_key) FROM fact_company_nav_owned)),
    ('fact_company_nav_owned', 'fund_key', 'relationships',
        (SELECT count(*) FROM fact_company_nav_owned WHERE fund_key NOT IN (SELECT fund_key FROM dim_funds))),
    ('fact_company_nav_owned', 'company_key', 'not_null',
        (SELECT count(*) - count(company_key) FROM fact_company_nav_owned)),
    ('fact_company_nav_owned', 'company_key', 'relationships',
        (SELECT count(*) FROM fact_company_nav_owned WHERE company_key NOT IN (SELECT company_key FROM dim_company))),
    ('fact_company_nav_owned', 'nav_date_key', 'not_null',
        (SELECT count(*) - count(nav_date_key) FROM fact_company_nav_owned)),
    ('fact_company_nav_owned', 'nav_date_key', 'relationships',
        (SELECT count(*) FROM fact_company_nav_owned WHERE nav_date_key NOT IN (SELECT date_key FROM dim_date))),
    ('fact_company_nav_owned', 'fund_key,company_key,nav_date_key', 'unique_combination',
        (SELECT count(*) FROM (SELECT fund_key, company_key, nav_date_key FROM fact_company_nav_owned
                               GROUP BY ALL HAVING count(*) > 1))),
    ('fact_company_nav_owned', 'is_current_company', 'accepted_values',
        (SELECT count(*) FROM fact_company_nav_owned WHERE is_current_company NOT IN (true, false))),
    ('fact_company_nav_scaled', 'fund_key', 'not_null',
        (SELECT count(*) - count(fund_key) FROM fact_company_nav_scaled)),
    ('fact_company_nav_scaled', 'fund_key', 'relationships',
        (SELECT count(*) FROM fact_company_nav_scaled WHERE fund_key NOT IN (SELECT fund_key FROM dim_funds))),
    ('fact_company_nav_scaled', 'company_key', 'not_null',
        (SELECT count(*) - count(company_key) FROM fact_company_nav_scaled)),
    ('fact_company_nav_scaled', 'company_key', 'relationships',
        (SELECT count(*) FROM fact_company_nav_scaled WHERE company_key NOT IN (SELECT company_key FROM dim_company))),
    ('fact_company_nav_scaled', 'nav_date_key', 'not_null',
        (SELECT count(*) - count(nav_date_key) FROM fact_company_nav_scaled)),
    ('fact_company_nav_scaled', 'nav_date_key', 'relationships',
        (SELECT count(*) FROM fact_company_nav_scaled WHERE nav_date_key NOT IN (SELECT date_key FROM dim_date))),
    ('fact_company_nav_scaled', 'fund_key,company_key,nav_date_key', 'unique_combination',
        (SELECT count(*) FROM (SELECT fund_key, company_key, nav_date_key FROM fact_company_nav_scaled
                               GROUP BY ALL HAVING count(*) > 1))),
    ('fact_company_nav_scaled', 'is_current_company', 'accepted_values',
        (SELECT count(*) FROM fact_company_nav_scaled WHERE is_current_company NOT IN (true, false))),
    ('fact_company_nav_compared', 'fund_key', 'relationships',
        (SELECT count(*) FROM fact_company_nav_compared WHERE fund_key NOT IN (SELECT fund_key FROM dim_funds))),
    ('fact_company_nav_compared', 'company_key', 'relationships',
        (SELECT count(*) FROM fact_company_nav_compared
         WHERE company_key NOT IN (SELECT company_key FROM dim_company))),
    ('fact_company_nav_compared', 'nav_date_key', 'relationships',
        (SELECT count(*) FROM fact_company_nav_compared WHERE nav_date_key NOT IN (SELECT date_key FROM dim_date))),
    ('fact_company_nav_compared', 'company_nav_m1', 'not_null',
        (SELECT count(*) - count(company_nav_m1) FROM fact_company_nav_compared))
) results(dataset, column_name, check_name, failures)
