SELECT file_id::varchar AS file_id, fields[1] AS fund_name, fields[2] AS fund_size, fields[3] AS transaction_type,
       fields[4] AS transaction_index, fields[5] AS transaction_date, fields[6] AS transaction_amount,
       fields[7] AS sector, fields[8] AS country, fields[9] AS region
FROM accepted_lines
WHERE extract_kind = 'fund'
