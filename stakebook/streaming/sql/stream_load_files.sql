SELECT extract_kind, upper(fund_name) AS fund_name, count(*) AS row_count, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date, sum(transaction_amount) AS control_total
FROM (SELECT * FROM loaded_fund_events UNION ALL BY NAME SELECT * FROM loaded_company_events)
JOIN (SELECT extract_kind, min(file_id)::varchar AS file_id FROM extract_files GROUP BY extract_kind, csv_text)
  USING (file_id)
GROUP BY 1, 2
