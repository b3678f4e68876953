WITH events AS (
    SELECT upper(fund_name) AS fund, transaction_date AS day, transaction_type AS kind, transaction_amount AS amount
    FROM stage_fund_events
    WHERE transaction_type IN ('VALUATION', 'CALL', 'DISTRIBUTION') AND transaction_date IS NOT NULL
),
anchors AS (SELECT fund, day, max(amount) AS value FROM events WHERE kind = 'VALUATION' GROUP BY ALL)
SELECT d.fund AS fund_name, d.day AS nav_date, a.day AS valuation_date_anchor,
       a.value + (SELECT coalesce(sum(if(kind = 'CALL', abs(amount), -abs(amount))), 0)
                  FROM events e
                  WHERE e.fund = d.fund AND kind <> 'VALUATION' AND d.day > a.day AND e.day BETWEEN a.day AND d.day)
           AS nav
FROM (SELECT DISTINCT fund, day FROM events) d
ASOF JOIN anchors a ON d.fund = a.fund AND d.day >= a.day
