SELECT fund_name, valuation_date, valuation_amount, flow_count, net_flow,
       valuation_amount + net_flow AS nav_with_flows, net_flow::double / nullif(valuation_amount, 0)::double AS impact
FROM fund_valuation_windows
JOIN fund_net_flows USING (fund_name)
WHERE flow_date = valuation_date
