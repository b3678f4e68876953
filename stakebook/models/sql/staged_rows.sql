-- Template: the staging rules, for raw rows with any of the extracts' columns.
SELECT * REPLACE (
       nullif(trim(fund_name, ' '), '') AS fund_name,
       CASE WHEN regexp_full_match(translate(fund_size, ', ', ''), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN try_cast(translate(fund_size, ', ', '') AS decimal(38, 0)) END AS fund_size,
       nullif(trim(company_id, ' '), '') AS company_id,
       nullif(trim(company_name, ' '), '') AS company_name,
       upper(nullif(trim(transaction_type, ' '), '')) AS transaction_type,
       CASE WHEN regexp_full_match(translate(transaction_index, ', ', ''), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN try_cast(translate(transaction_index, ', ', '') AS decimal(18, 6)) END AS transaction_index,
       CASE WHEN regexp_full_match(transaction_date, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} *')
             AND transaction_date NOT LIKE '%/0000%'
            THEN try_strptime(trim(transaction_date, ' '), '%d/%m/%Y')::date END AS transaction_date,
       CASE WHEN regexp_full_match(translate(transaction_amount, ', ', ''), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN try_cast(translate(transaction_amount, ', ', '') AS decimal(18, 2)) END AS transaction_amount,
       nullif(trim(sector, ' '), '') AS sector,
       nullif(trim(country, ' '), '') AS country,
       nullif(trim(region, ' '), '') AS region)
FROM (SELECT * FROM $1
      UNION ALL BY NAME
      SELECT '' AS fund_size, '' AS company_id, '' AS company_name, '' AS sector, '' AS country, '' AS region
      WHERE false)
