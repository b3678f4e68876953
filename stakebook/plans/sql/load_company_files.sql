SELECT file_id::varchar AS file_id, fields[1] AS fund_name, fields[2] AS company_id, fields[3] AS company_name,
       fields[4] AS transaction_type, fields[5] AS transaction_index, fields[6] AS transaction_date,
       fields[7] AS transaction_amount, fields[8] AS sector, fields[9] AS country, fields[10] AS region
FROM accepted_lines
WHERE extract_kind = 'company'
