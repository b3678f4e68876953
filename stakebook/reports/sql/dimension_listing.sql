SELECT *, row_number() OVER (PARTITION BY entity ORDER BY member_key = '_UNKNOWN' DESC, natural_key) AS line_number
FROM (SELECT 'fund' AS entity, fund_key AS member_key, fund_name AS natural_key FROM dim_funds
      UNION ALL
      SELECT 'company', company_key, company_id FROM dim_company)
