SELECT f.*,
       CASE WHEN extract_kind NOT IN ('fund', 'company') THEN 'unknown_kind'
            WHEN number IS NULL THEN 'empty'
            WHEN [trim(name, ' ') FOR name IN fields] = string_split(if(extract_kind = 'fund',
                'fund_name,fund_size,transaction_type,transaction_index,transaction_date,transaction_amount,'
                    || 'sector,country,region',
                'fund_name,company_id,company_name,transaction_type,transaction_index,transaction_date,'
                    || 'transaction_amount,sector,country,region,,'), ',') THEN 'loaded'
            ELSE 'bad_header' END AS status,
       len(fields) AS width
FROM extract_files f
LEFT JOIN delivered_lines l ON l.file_id = f.file_id AND number = 1
