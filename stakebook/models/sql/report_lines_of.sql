-- Template: valuations with their report total and NAV change point, if any, from staged company and fund events.
SELECT v.*, n.nav AS fund_nav, n.nav_date,
       (n.nav * 100)::hugeint AS numerator,
       (sum(valuation_amount) OVER (PARTITION BY v.fund_name, valuation_date) * 100)::hugeint AS denominator,
       numerator::double / nullif(denominator, 0)::double AS scale_to_fund
FROM valuations_of($1) v
LEFT JOIN nav_change_points_of($2) n ON n.fund_name = v.fund_name AND n.nav_date = v.valuation_date
