-- Template: company valuations from staged company events.
SELECT DISTINCT ON (upper(e.fund_name), upper(e.company_id), transaction_date)
       upper(e.fund_name) AS fund_name, upper(e.company_id) AS company_id, company_name,
       transaction_date AS valuation_date, transaction_amount AS valuation_amount
FROM $1 e
WHERE transaction_type = 'VALUATION'
ORDER BY transaction_index NULLS LAST, transaction_amount DESC NULLS LAST, company_name DESC NULLS LAST
