SELECT dataset, column_name, raw_value, if(fund_name IS NULL, 'missing', 'unreadable') AS problem, row_count
FROM staged_rows(required_values)
WHERE CASE column_name WHEN 'fund_size' THEN fund_size IS NULL
                       WHEN 'transaction_index' THEN transaction_index IS NULL
                       WHEN 'transaction_date' THEN transaction_date IS NULL
                       WHEN 'transaction_amount' THEN transaction_amount IS NULL
                       ELSE fund_name IS NULL END
