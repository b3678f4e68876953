SELECT feed, received_at::date AS received_date, count(*) AS deliveries, count(DISTINCT event_id) AS messages,
       count(DISTINCT event_id) FILTER (fund_name IS NULL OR transaction_type IS NULL OR transaction_date IS NULL
                                        OR transaction_amount IS NULL) AS unusable,
       count(DISTINCT event_id) FILTER (transaction_date + 90 < received_at::date) AS backdated
FROM (SELECT 'fund' AS feed, * FROM staged_rows(fund_feed)
      UNION ALL BY NAME
      SELECT 'company' AS feed, * FROM staged_rows(company_feed))
GROUP BY 1, 2
