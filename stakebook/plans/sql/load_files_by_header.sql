WITH headers AS (
    SELECT file_id, extract_kind,
           [translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR name IN fields]
               AS names,
           if(extract_kind = 'fund', ['fund_size'], ['company_id', 'company_name'])
               || ['fund_name', 'transaction_type', 'transaction_index', 'transaction_date', 'transaction_amount',
                   'sector', 'country', 'region'] AS needed
    FROM extract_files
    JOIN delivered_lines USING (file_id)
    WHERE number = 1 AND extract_kind IN ('fund', 'company')
),
bound AS (
    SELECT file_id, extract_kind, map(needed, [nullif(fields[list_position(names, name)], '') FOR name IN needed]) AS v
    FROM headers
    JOIN delivered_lines USING (file_id)
    WHERE number > 1 AND len(fields) = len(names) AND list_has_all(names, needed)
      AND len([name FOR name IN names IF name IN needed]) = len(needed)
)
SELECT file_id, extract_kind, v['fund_name'] AS fund_name, v['fund_size'] AS fund_size, v['company_id'] AS company_id,
       v['company_name'] AS company_name, v['transaction_type'] AS transaction_type,
       v['transaction_index'] AS transaction_index, v['transaction_date'] AS transaction_date,
       v['transaction_amount'] AS transaction_amount, v['sector'] AS sector, v['country'] AS country,
       v['region'] AS region
FROM bound
