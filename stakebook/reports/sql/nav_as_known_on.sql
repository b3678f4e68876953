WITH known AS (
    SELECT known_on, e.* REPLACE (coalesce(upper(fund_name), '') AS fund_name)
    FROM (SELECT make_timestamp(2025, unnest([2, 5, 8, 11]), 15, 12, 0, 0) AS known_on)
    JOIN all_fund_events e ON coalesce(received_at <= known_on, true)
),
valued AS (
    SELECT DISTINCT ON (known_on, fund_name, transaction_date)
           known_on, fund_name, transaction_date AS anchor, transaction_amount AS amount
    FROM known
    WHERE transaction_type = 'VALUATION' AND transaction_date IS NOT NULL
    ORDER BY transaction_index DESC NULLS FIRST, transaction_amount DESC NULLS LAST
),
days AS (
    SELECT known_on, fund_name, greatest(transaction_date, DATE '2020-01-01') AS day,
           sum(transaction_amount) FILTER (transaction_type IN ('CALL', 'DISTRIBUTION') AND fund_name <> ''
                                           AND transaction_date >= DATE '2020-01-01') AS moved
    FROM known
    WHERE transaction_date <= DATE '2035-12-31'
    GROUP BY ALL
),
navs AS (
    SELECT d.known_on, nullif(d.fund_name, '') AS fund_name, day, anchor,
           amount + sum(coalesce(moved, 0)) OVER (PARTITION BY d.known_on, d.fund_name, anchor ORDER BY day) AS nav
    FROM days d
    ASOF JOIN valued v ON v.known_on = d.known_on AND v.fund_name = d.fund_name AND day >= anchor
)
SELECT known_on, coalesce(md5(fund_name), '_UNKNOWN') AS fund_key, fund_name, min(day) AS nav_date,
       anchor AS valuation_date_anchor, nav
FROM navs
GROUP BY ALL
