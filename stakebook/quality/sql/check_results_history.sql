WITH verdicts AS (
    SELECT date_trunc('month', s.received_at)::date AS run_month,
           unnest([
               {'column_name': 'fund_name', 'check_name': 'not_null', 'failed': r.fund_name IS NULL},
               ('fund_size', 'not_null', r.fund_size IS NULL),
               ('transaction_date', 'not_null', r.transaction_date IS NULL),
               ('transaction_amount', 'not_null', r.transaction_amount IS NULL),
               ('transaction_type', 'accepted_values',
                   r.transaction_type NOT IN ('Commitment', 'Valuation', 'Call', 'Distribution')),
               ('fund_size', 'parses', s.fund_size IS NULL),
               ('transaction_index', 'parses', s.transaction_index IS NULL),
               ('transaction_date', 'parses', s.transaction_date IS NULL)
           ], recursive := true)
    FROM (SELECT DISTINCT * FROM fund_feed) r
    JOIN fund_messages s USING (event_id)
),
runs AS (
    SELECT run_month, column_name, check_name, count(*) AS rows_checked, count(*) FILTER (failed) AS failures
    FROM verdicts
    GROUP BY ALL
)
SELECT *, lag(failures) OVER earlier AS previous_failures,
       coalesce(failures * lag(rows_checked) OVER earlier > previous_failures * rows_checked, false) AS got_worse
FROM runs
WINDOW earlier AS (PARTITION BY column_name, check_name ORDER BY run_month)
