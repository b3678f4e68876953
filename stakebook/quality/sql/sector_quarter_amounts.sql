-- All amounts of each sector and quarter in order, from which the valuation distribution is estimated.
SELECT sector, last_day(date_trunc('quarter', valuation_date) + INTERVAL 2 MONTH) AS quarter_end,
       list(valuation_amount ORDER BY valuation_amount) AS amounts
FROM company_valuations
JOIN known_companies USING (company_id)
WHERE valuation_date IS NOT NULL AND valuation_amount IS NOT NULL
GROUP BY ALL
