-- The inputs of each fund's internal rate of return: its NAV, and its net flows with their age in days.
SELECT fund_name, nav, list(DATE '2024-12-31' - flow_date) AS ages, list(net_flow) AS flows
FROM fund_nav_current
JOIN fund_net_flows USING (fund_name)
WHERE nav IS NOT NULL AND flow_date <= DATE '2024-12-31'
GROUP BY ALL
