-- Report lines on ownership days, with their scaled NAV and the uncapped share as a fraction.
SELECT l.* EXCLUDE (numerator, denominator, exact_share), exact_share AS company_nav_m2, ownership_pct,
       (committed * 100)::hugeint AS numerator, fund_size::hugeint * 100 AS denominator
FROM exact_shares_of(report_lines) l
JOIN fund_ownership USING (fund_name)
WHERE asof_date = valuation_date
