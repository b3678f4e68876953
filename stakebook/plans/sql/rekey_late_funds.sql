SELECT fund_name, company_id, valuation_date, valuation_amount,
       coalesce(md5(late_name), '_UNKNOWN') AS fund_key, late_name IS NOT NULL AS resolved
FROM company_valuations
ANTI JOIN known_funds USING (fund_name)
LEFT JOIN (SELECT DISTINCT upper(fund_name) AS late_name FROM fund_messages) ON late_name = fund_name
