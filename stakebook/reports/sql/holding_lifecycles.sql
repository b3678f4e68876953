WITH dated AS (SELECT * FROM company_valuations WHERE valuation_date <= DATE '2024-12-31')
SELECT fund_name, company_id,
       min(valuation_date) FILTER (valuation_amount IS NOT NULL) AS first_valued,
       max(valuation_date) FILTER (valuation_amount IS NOT NULL) AS last_valued,
       count(valuation_amount) AS valuation_count,
       any_value(valuation_amount ORDER BY valuation_date) AS first_amount,
       any_value(valuation_amount ORDER BY valuation_date DESC) AS last_amount,
       max(valuation_amount) AS peak_amount, max(valuation_date) AS last_reported,
       bool_or(valuation_date = (SELECT max(valuation_date) FROM dated r WHERE r.fund_name = d.fund_name)) AS still_held
FROM dated d
WHERE fund_name IS NOT NULL AND company_id <> '0'
GROUP BY 1, 2
