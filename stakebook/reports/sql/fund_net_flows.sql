SELECT upper(fund_name) AS fund_name, transaction_date AS flow_date,
       coalesce(sum(transaction_amount) FILTER (transaction_type = 'CALL'), 0) AS called,
       coalesce(sum(transaction_amount) FILTER (transaction_type = 'DISTRIBUTION'), 0) AS distributed,
       called + distributed AS net_flow, count(*) AS flow_count
FROM stage_fund_events
WHERE transaction_type IN ('CALL', 'DISTRIBUTION') AND fund_name IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY 1, 2
