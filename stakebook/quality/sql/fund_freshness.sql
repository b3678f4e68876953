WITH events AS (
    SELECT 'fund' AS side, * FROM stage_fund_events
    UNION ALL BY NAME
    SELECT 'company' AS side, * FROM stage_company_events
),
dated AS (SELECT *, if(transaction_date <= DATE '2024-12-31', transaction_date, NULL) AS past FROM events)
SELECT upper(fund_name) AS fund_name,
       max(past) FILTER (side = 'fund' AND transaction_type = 'VALUATION') AS last_fund_valuation,
       max(past) FILTER (side = 'fund' AND transaction_type IN ('CALL', 'DISTRIBUTION')) AS last_flow,
       max(past) FILTER (side = 'company' AND transaction_type = 'VALUATION') AS last_company_valuation,
       (DATE '2024-12-31' - last_fund_valuation)::int AS valuation_age_days,
       (last_fund_valuation - last_company_valuation)::int AS company_lag_days,
       count(transaction_date) - count(past) AS future_rows
FROM dated
WHERE fund_name IS NOT NULL
GROUP BY 1
