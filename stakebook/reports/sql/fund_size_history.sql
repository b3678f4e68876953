WITH days AS (
    SELECT upper(fund_name) AS fund_name, transaction_date AS day, max(fund_size) AS fund_size
    FROM stage_fund_events
    WHERE fund_name IS NOT NULL AND transaction_date IS NOT NULL AND fund_size IS NOT NULL
    GROUP BY 1, 2
),
runs AS (
    SELECT fund_name, fund_size, min(day) AS valid_from, valid_to
    FROM (SELECT *, (SELECT min(o.day) FROM days o
                     WHERE o.fund_name = d.fund_name AND o.day > d.day AND o.fund_size <> d.fund_size) AS valid_to
          FROM days d)
    GROUP BY ALL
)
SELECT fund_name, (rank() OVER (PARTITION BY fund_name ORDER BY valid_from))::int AS version,
       fund_size, valid_from, valid_to
FROM runs
