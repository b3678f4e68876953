SELECT fund_name, valuation_date_anchor, valuation_amount, flows_cum_from_anchor AS flows_since, nav
FROM daily_nav_of(all_fund_events)
WHERE fund_name IS NOT NULL AND nav_date = DATE '2025-12-31'
