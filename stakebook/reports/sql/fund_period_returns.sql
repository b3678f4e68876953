WITH periods AS (
    SELECT s.fund_name, s.valuation_date AS start_date, e.valuation_date AS end_date,
           s.valuation_amount AS start_value, e.valuation_amount AS end_value,
           coalesce(sum(f.net_flow), 0) AS net_flow,
           coalesce(sum(f.net_flow * (e.valuation_date - flow_date)), 0) AS flow_days
    FROM fund_valuation_windows s
    JOIN fund_valuation_windows e ON e.fund_name = s.fund_name AND e.valuation_date = s.next_valuation_date
    LEFT JOIN fund_net_flows f
      ON f.fund_name = s.fund_name AND flow_date >= s.valuation_date AND flow_date < e.valuation_date
    GROUP BY 1, 2, 3, 4, 5
),
weighted AS (SELECT *, start_value::decimal(38, 2) * (end_date - start_date) + flow_days AS capital_days FROM periods)
SELECT * EXCLUDE (flow_days, capital_days), end_value - net_flow - start_value AS gain,
       if(capital_days > 0, (gain * (end_date - start_date) * 100)::double / (capital_days * 100)::double, NULL)
           AS period_return
FROM weighted
