-- The lines of each fund's latest report at every month end, with that day's NAV over the report's total.
WITH reports AS (
    SELECT fund_name, valuation_date, sum(valuation_amount) AS total
    FROM company_valuations
    WHERE valuation_date IS NOT NULL
    GROUP BY ALL
)
SELECT v.*, nav_date, (nav * 100)::hugeint AS numerator, (total * 100)::hugeint AS denominator
FROM (SELECT * FROM fund_nav_daily WHERE nav_date = last_day(nav_date)) n
ASOF JOIN reports r ON n.fund_name = r.fund_name AND n.nav_date >= r.valuation_date
JOIN company_valuations v ON v.fund_name = r.fund_name AND v.valuation_date = r.valuation_date
