SELECT dataset, column_name, check_name, 'warn' AS severity, failures FROM (VALUES
    ('fund_events_checked', 'fund_name', 'not_null',
        (SELECT count(*) - count(fund_name) FROM fund_events_checked)),
    ('fund_events_checked', 'transaction_date', 'not_null',
        (SELECT count(*) - count(transaction_date) FROM fund_events_checked)),
    ('fund_events_checked', 'transaction_type', 'not_null',
        (SELECT count(*) - count(transaction_type) FROM fund_events_checked)),
    ('fund_events_checked', 'transaction_amount', 'not_null',
        (SELECT count(*) - count(transaction_amount) FROM fund_events_checked)),
    ('fund_events_checked', 'transaction_type', 'accepted_values',
        (SELECT count(*) FROM fund_events_checked WHERE warnings LIKE '%unknown_type%')),
    ('company_valuations', 'fund_name', 'not_null',
        (SELECT count(*) - count(fund_name) FROM company_valuations)),
    ('company_valuations', 'company_id', 'not_null',
        (SELECT count(*) - count(company_id) FROM company_valuations)),
    ('company_valuations', 'valuation_date', 'not_null',
        (SELECT count(*) - count(valuation_date) FROM company_valuations)),
    ('company_valuations', 'valuation_amount', 'not_null',
        (SELECT count(*) - count(valuation_amount) FROM company_valuations)),
    ('company_valuations', 'fund_name,company_id,valuation_date', 'unique_combination',
        (SELECT count(*) FROM (SELECT fund_name, company_id, valuation_date FROM company_valuations
                               GROUP BY ALL HAVING count(*) > 1))),
    ('fund_ownership', 'fund_name', 'not_null',
        (SELECT count(*) - count(fund_name) FROM fund_ownership)),
    ('fund_ownership', 'asof_date', 'not_null',
        (SELECT count(*) - count(asof_date) FROM fund_ownership)),
    ('fund_ownership', 'ownership_pct', 'not_null',
        (SELECT count(*) - count(ownership_pct) FROM fund_ownership)),
    ('fund_ownership', 'fund_name,asof_date', 'unique_combination',
        (SELECT count(*) FROM (SELECT fund_name, asof_date FROM fund_ownership
                               GROUP BY ALL HAVING count(*) > 1)))
) results(dataset, column_name, check_name, failures)
