SELECT dataset, column_name, check_name, 'warn' AS severity, failures FROM (VALUES
    ('fund_extract', 'fund_name', 'not_null',
        (SELECT count(*) - count(fund_name) FROM fund_extract)),
    ('fund_extract', 'fund_size', 'not_null',
        (SELECT count(*) - count(fund_size) FROM fund_extract)),
    ('fund_extract', 'transaction_date', 'not_null',
        (SELECT count(*) - count(transaction_date) FROM fund_extract)),
    ('fund_extract', 'transaction_amount', 'not_null',
        (SELECT count(*) - count(transaction_amount) FROM fund_extract)),
    ('fund_extract', 'transaction_type', 'accepted_values',
        (SELECT count(*) FROM fund_extract
         WHERE transaction_type NOT IN ('Commitment', 'Valuation', 'Call', 'Distribution'))),
    ('fund_extract', 'fund_size', 'parses',
        (SELECT count(*) - count(fund_size) FROM stage_fund_events)),
    ('fund_extract', 'transaction_index', 'parses',
        (SELECT count(*) - count(transaction_index) FROM stage_fund_events)),
    ('fund_extract', 'transaction_date', 'parses',
        (SELECT count(*) - count(transaction_date) FROM stage_fund_events)),
    ('company_extract', 'company_name', 'not_null',
        (SELECT count(*) - count(company_name) FROM company_extract)),
    ('company_extract', 'transaction_amount', 'not_null',
        (SELECT count(*) - count(transaction_amount) FROM company_extract)),
    ('company_extract', 'transaction_type', 'accepted_values',
        (SELECT count(*) FROM company_extract WHERE transaction_type NOT IN ('Valuation'))),
    ('company_extract', 'transaction_date', 'parses',
        (SELECT count(*) - count(transaction_date) FROM stage_company_events))
) results(dataset, column_name, check_name, failures)
