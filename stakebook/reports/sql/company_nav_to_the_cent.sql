WITH floored AS (
    SELECT *, (valuation_amount::decimal(38, 2) * 100)::hugeint * numerator * sign(denominator) AS product,
           (product % abs(denominator) + abs(denominator)) % abs(denominator) AS loss,
           (product - loss) // abs(denominator) AS cents
    FROM report_lines
    WHERE valuation_amount IS NOT NULL AND scale_to_fund IS NOT NULL
),
settled AS (
    SELECT *,
           row_number() OVER (report ORDER BY loss DESC, company_id NULLS LAST) <= numerator - sum(cents) OVER report
               AS got_extra_cent
    FROM floored
    WINDOW report AS (PARTITION BY fund_name, nav_date)
)
SELECT fund_name, company_id, nav_date, valuation_amount,
       ((cents + got_extra_cent::int)::decimal(36, 0) * 0.01)::decimal(38, 2) AS company_nav, got_extra_cent
FROM settled
