SELECT * EXCLUDE (valuation_amount), nav_date = DATE '2024-12-31' AS is_current
FROM daily_nav_of(stage_fund_events)
WHERE fund_name IS NOT NULL AND nav_date <= DATE '2024-12-31'
