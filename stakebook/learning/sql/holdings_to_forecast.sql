-- The holdings that get a forecast, with their last and their actual amount.
SELECT l.fund_name, l.company_id, l.valuation_amount AS last_amount, a.valuation_amount AS actual_amount
FROM company_valuations l
LEFT JOIN company_valuations a
  ON a.fund_name = l.fund_name AND a.company_id = l.company_id AND a.valuation_date = DATE '2024-12-31'
WHERE l.valuation_date = DATE '2024-09-30' AND l.fund_name IS NOT NULL
  AND l.company_id <> '0' AND l.valuation_amount > 0
