WITH funds AS (
    SELECT upper(fund_name) AS fund_name, max(fund_size) AS fund_size,
           list({'day': transaction_date, 'amount': transaction_amount} ORDER BY transaction_date)
               FILTER (transaction_type = 'COMMITMENT' AND transaction_date IS NOT NULL) AS pledges
    FROM stage_fund_events
    WHERE fund_name IS NOT NULL
    GROUP BY 1
)
SELECT fund_name, date AS asof_date,
       coalesce(list_sum([p.amount FOR p IN pledges IF p.day BETWEEN DATE '2020-01-01' AND date]), 0)::decimal(38, 2)
           AS committed,
       fund_size,
       committed::double / nullif(fund_size, 0)::double AS ownership_pct
FROM funds
JOIN calendar_dates
  ON date >= coalesce(pledges[1].day, DATE '2024-12-31') AND date <= coalesce(pledges[-1].day, DATE '2024-12-31')
