SELECT dataset, column_name, check_name, 'warn' AS severity, failures FROM (VALUES
    ('dim_funds', 'fund_key', 'not_null',
        (SELECT count(*) - count(fund_key) FROM dim_funds)),
    ('dim_funds', 'fund_key', 'unique',
        (SELECT count(fund_key) FROM (SELECT fund_key FROM dim_funds GROUP BY ALL HAVING count(*) > 1))),
    ('dim_funds', 'fund_name', 'not_null',
        (SELECT count(*) - count(fund_name) FROM dim_funds)),
    ('dim_funds', 'fund_name', 'unique',
        (SELECT count(fund_name) FROM (SELECT fund_name FROM dim_funds GROUP BY ALL HAVING count(*) > 1))),
    ('dim_company', 'company_key', 'not_null',
        (SELECT count(*) - count(company_key) FROM dim_company)),
    ('dim_company', 'company_key', 'unique',
        (SELECT count(company_key) FROM (SELECT company_key FROM dim_company GROUP BY ALL HAVING count(*) > 1))),
    ('dim_company', 'company_id', 'not_null',
        (SELECT count(*) - count(company_id) FROM dim_company)),
    ('dim_company', 'company_id', 'unique',
        (SELECT count(company_id) FROM (SELECT company_id FROM dim_company GROUP BY ALL HAVING count(*) > 1))),
    ('dim_date', 'date_key', 'not_null',
        (SELECT count(*) - count(date_key) FROM dim_date)),
    ('dim_date', 'date_key', 'unique',
        (SELECT count(date_key) FROM (SELECT date_key FROM dim_date GROUP BY ALL HAVING count(*) > 1))),
    ('dim_date', 'date_id', 'not_null',
        (SELECT count(*) - count(date_id) FROM dim_date)),
    ('dim_date', 'date_id', 'unique',
        (SELECT count(date_id) FROM (SELECT date_id FROM dim_date GROUP BY ALL HAVING count(*) > 1))),
    ('dim_date', 'date', 'unique',
        (SELECT count(date) FROM (SELECT date FROM dim_date GROUP BY ALL HAVING count(*) > 1)))
) results(dataset, column_name, check_name, failures)
