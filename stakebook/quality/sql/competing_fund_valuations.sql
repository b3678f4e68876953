SELECT w.fund_name, valuation_date, count(*) AS row_count, count(DISTINCT transaction_amount) AS distinct_amounts,
       min(transaction_amount) AS lowest_amount, max(transaction_amount) AS highest_amount,
       valuation_amount AS chosen_amount, highest_amount::decimal(38, 2) - valuation_amount AS policy_gap,
       count(*) FILTER (e.transaction_index IS NOT DISTINCT FROM w.transaction_index) > 1 AS index_tied
FROM fund_valuation_windows w
JOIN stage_fund_events e ON upper(e.fund_name) = w.fund_name AND transaction_date = valuation_date
WHERE transaction_type = 'VALUATION'
GROUP BY w.fund_name, valuation_date, valuation_amount
HAVING row_count > 1
