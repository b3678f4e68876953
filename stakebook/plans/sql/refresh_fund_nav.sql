SELECT n.*,
       EXISTS (SELECT 1 FROM fund_messages m
               WHERE upper(m.fund_name) IS NOT DISTINCT FROM n.fund_name AND transaction_date IS NOT NULL
                 AND transaction_type IN ('VALUATION', 'CALL', 'DISTRIBUTION')) AS refreshed
FROM nav_change_points_of(all_fund_events) n
