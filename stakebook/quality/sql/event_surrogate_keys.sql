SELECT entity,
       md5(concat_ws('-', coalesce(fund_name, '_null_'), if(entity = 'company', coalesce(company_id, '_null_'), NULL),
                     coalesce(transaction_type, '_null_'), coalesce(transaction_date::varchar, '_null_'),
                     coalesce(transaction_index::varchar, '_null_'))) AS event_key,
       fund_name, company_id, transaction_type, transaction_date, transaction_index,
       count(*) AS row_count, count(DISTINCT transaction_amount) AS distinct_amounts
FROM (SELECT * REPLACE (upper(fund_name) AS fund_name, upper(company_id) AS company_id)
      FROM (SELECT 'fund' AS entity, * FROM stage_fund_events
            UNION ALL BY NAME
            SELECT 'company' AS entity, * FROM stage_company_events))
GROUP BY ALL
