-- The number of companies that each fund has held in each sector, from which its profile is made.
SELECT fund_name, sector, count(DISTINCT company_id) AS companies
FROM company_valuations
JOIN known_companies USING (company_id)
WHERE fund_name IS NOT NULL AND sector <> 'N/A'
GROUP BY ALL
