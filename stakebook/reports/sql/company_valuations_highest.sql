SELECT DISTINCT ON (v.fund_name, v.company_id, valuation_date)
       v.fund_name, v.company_id, e.company_name, valuation_date, transaction_amount AS valuation_amount,
       v.valuation_amount AS amount_by_index, transaction_amount IS DISTINCT FROM v.valuation_amount AS policy_differs
FROM company_valuations v
JOIN stage_company_events e
  ON upper(e.fund_name) IS NOT DISTINCT FROM v.fund_name AND upper(e.company_id) IS NOT DISTINCT FROM v.company_id
 AND transaction_date IS NOT DISTINCT FROM v.valuation_date
WHERE transaction_type = 'VALUATION'
ORDER BY transaction_amount DESC NULLS LAST, transaction_index NULLS LAST, e.company_name DESC NULLS LAST
