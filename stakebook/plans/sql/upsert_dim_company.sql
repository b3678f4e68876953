SELECT a.*,
       CASE WHEN b.company_key IS NULL THEN 'inserted'
            WHEN [a.company_name, a.sector, a.country, a.region]
                 IS DISTINCT FROM [b.company_name, b.sector, b.country, b.region] THEN 'updated'
            ELSE 'unchanged' END AS change
FROM company_dimension_of(all_company_events) a
LEFT JOIN dim_company b ON a.company_key = b.company_key
