SELECT fund_name, valuation_date, count(*) AS company_count, sum(valuation_amount) AS total_valuation,
       max(weight) AS largest_weight, 1 / sum(weight * weight) AS effective_companies
FROM (
    SELECT *, valuation_amount::double / sum(valuation_amount) OVER (PARTITION BY fund_name, valuation_date) AS weight
    FROM company_valuations
    WHERE fund_name IS NOT NULL AND company_id <> '0' AND valuation_date IS NOT NULL AND valuation_amount > 0
)
GROUP BY 1, 2
