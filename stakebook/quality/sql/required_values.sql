-- The distinct values of the required columns, each offered to every staging rule.
SELECT dataset, column_name, raw_value, count(*) AS row_count,
       raw_value AS fund_name, raw_value AS fund_size, raw_value AS transaction_type,
       raw_value AS transaction_index, raw_value AS transaction_date, raw_value AS transaction_amount
FROM raw_values
WHERE column_name NOT IN ('company_name', 'sector', 'country', 'region')
GROUP BY 1, 2, 3
