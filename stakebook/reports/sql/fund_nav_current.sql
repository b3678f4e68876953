SELECT fund_key, f.fund_name, valuation_date_anchor, valuation_amount, flows_cum_from_anchor AS flows_since, nav
FROM known_funds f
LEFT JOIN daily_nav_of(stage_fund_events) n ON n.fund_name = f.fund_name AND nav_date = DATE '2024-12-31'
