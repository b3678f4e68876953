WITH valued AS (SELECT * FROM company_valuations WHERE valuation_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31')
SELECT a.fund_name, a.company_id,
       (date_trunc('quarter', b.valuation_date) + INTERVAL 3 MONTH)::date AS gap_start,
       date_trunc('quarter', a.valuation_date)::date - 1 AS gap_end,
       (date_diff('month', gap_start, gap_end + 1) // 3)::int AS quarters_missing,
       b.valuation_date AS valued_before, a.valuation_date AS valued_after
FROM valued a
ASOF JOIN valued b ON a.fund_name = b.fund_name AND a.company_id = b.company_id AND a.valuation_date > b.valuation_date
WHERE gap_start < gap_end
