SELECT v.fund_name, v.valuation_date, n.valuation_date AS next_valuation_date, v.transaction_index, v.valuation_amount
FROM fund_valuations_of(stage_fund_events) v
ASOF LEFT JOIN fund_valuations_of(stage_fund_events) n
  ON v.fund_name = n.fund_name AND v.valuation_date < n.valuation_date
WHERE v.fund_name IS NOT NULL
