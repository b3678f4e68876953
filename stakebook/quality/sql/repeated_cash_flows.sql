SELECT upper(fund_name) AS fund_name, transaction_type, transaction_date, transaction_amount, transaction_index,
       count(*) AS copies, sum(transaction_amount) - transaction_amount AS excess_amount
FROM stage_fund_events
WHERE transaction_type IN ('COMMITMENT', 'CALL', 'DISTRIBUTION')
  AND fund_name IS NOT NULL AND transaction_date IS NOT NULL AND transaction_amount IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
HAVING copies > 1
