WITH spaced AS (
    SELECT upper(fund_name) AS fund, upper(company_id) AS company, received_at, transaction_date,
           received_at - INTERVAL 30 MINUTE > lag(received_at) OVER (PARTITION BY upper(fund_name) ORDER BY received_at)
               AS after_pause
    FROM company_messages
    WHERE transaction_type = 'VALUATION' AND fund_name IS NOT NULL
)
SELECT fund AS fund_name, min(received_at) AS first_received, max(received_at) AS last_received,
       count(*) AS message_count, count(DISTINCT company) AS company_count,
       max(transaction_date) AS latest_valuation_date
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY fund ORDER BY received_at) AS report FROM spaced)
GROUP BY fund, report
