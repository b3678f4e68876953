-- Template: each fund's NAV on every calendar day, from staged fund events.
WITH fund_calendar AS (
    SELECT fund_name, date
    FROM (SELECT fund_name, min(valuation_date) AS valued_from FROM fund_valuations_of($1) GROUP BY 1)
    JOIN calendar_dates ON date >= valued_from
),
anchored AS (
    SELECT c.fund_name, c.date, v.valuation_date, v.valuation_amount
    FROM fund_calendar c
    ASOF JOIN fund_valuations_of($1) v
      ON coalesce(c.fund_name, '') = coalesce(v.fund_name, '') AND c.date >= v.valuation_date
),
cash AS (
    SELECT upper(fund_name) AS fund_name, transaction_date AS date, sum(transaction_amount) AS moved
    FROM $1
    WHERE transaction_type IN ('CALL', 'DISTRIBUTION')
    GROUP BY 1, 2
)
SELECT fund_name, date AS nav_date, valuation_date AS valuation_date_anchor, valuation_amount,
       sum(coalesce(moved, 0)) OVER (PARTITION BY fund_name, valuation_date ORDER BY date) AS flows_cum_from_anchor,
       valuation_amount + flows_cum_from_anchor AS nav
FROM anchored
LEFT JOIN cash USING (fund_name, date)
