WITH valued AS (SELECT * FROM company_valuations WHERE valuation_date IS NOT NULL AND valuation_amount IS NOT NULL)
SELECT a.fund_name, a.company_id, a.valuation_date, a.valuation_amount,
       b.valuation_date AS previous_date, b.valuation_amount AS previous_amount,
       a.valuation_amount::double / previous_amount::double AS ratio, if(ratio > 1, 'up', 'down') AS direction
FROM valued a
ASOF JOIN valued b ON a.fund_name = b.fund_name AND a.company_id = b.company_id AND a.valuation_date > b.valuation_date
WHERE previous_amount > 0
  AND (a.valuation_amount >= 3 * previous_amount::decimal(38, 2)
       OR 3 * a.valuation_amount::decimal(38, 2) <= previous_amount)
