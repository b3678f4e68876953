-- Template: the winning valuation of each fund and day, the nameless fund included, from staged fund events.
SELECT DISTINCT ON (upper(e.fund_name), transaction_date)
       upper(e.fund_name) AS fund_name, transaction_date AS valuation_date, transaction_index,
       transaction_amount AS valuation_amount
FROM $1 e
WHERE transaction_type = 'VALUATION' AND transaction_date IS NOT NULL
ORDER BY transaction_index DESC NULLS FIRST, transaction_amount DESC NULLS LAST
