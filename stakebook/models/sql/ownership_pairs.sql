-- Each company valuation with every ownership day of its fund up to its date, the share capped at 1.
SELECT v.*, asof_date,
       if(o.ownership_pct > 1, 1, o.ownership_pct) AS ownership_pct,
       if(o.ownership_pct > 1, 1, (committed * 100)::hugeint) AS numerator,
       if(o.ownership_pct > 1, 1, fund_size::hugeint * 100) AS denominator
FROM company_valuations v
JOIN fund_ownership o USING (fund_name)
WHERE asof_date <= valuation_date
