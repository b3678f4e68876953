WITH series AS (
    SELECT 'owned' AS method, fund_name, min(asof_date) AS first_row FROM fund_ownership GROUP BY ALL
    UNION ALL
    SELECT 'scaled', fund_name, min(nav_date) FROM fact_fund_nav GROUP BY ALL
),
candidates AS (
    SELECT unnest(['owned', 'scaled']) AS method, fund_name, company_id, valuation_date, valuation_amount
    FROM company_valuations
),
dropped AS (
    SELECT * FROM candidates
    EXCEPT SELECT 'owned', fund_name, company_id, nav_date, valuation_amount FROM fact_company_nav_owned
    EXCEPT SELECT 'scaled', fund_name, company_id, nav_date, valuation_amount FROM fact_company_nav_scaled
)
SELECT dropped.*,
       CASE WHEN fund_name IS NULL THEN 'no_fund'
            WHEN valuation_date IS NULL THEN 'no_date'
            WHEN fund_key IS NULL THEN 'unknown_fund'
            WHEN first_row IS NULL THEN 'no_series'
            WHEN valuation_date < first_row THEN 'too_early'
            ELSE 'no_nav_that_day' END AS reason
FROM dropped
LEFT JOIN known_funds USING (fund_name)
LEFT JOIN series USING (method, fund_name)
