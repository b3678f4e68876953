SELECT *,
       nullif(concat_ws(',',
           CASE WHEN fund_name IS NULL THEN 'no_fund' END,
           CASE WHEN transaction_date IS NULL THEN 'no_date' END,
           CASE WHEN transaction_type IS NULL THEN 'no_type' END,
           CASE WHEN transaction_type NOT IN ('COMMITMENT', 'CALL', 'DISTRIBUTION', 'VALUATION')
                THEN 'unknown_type' END,
           CASE WHEN transaction_amount IS NULL THEN 'no_amount' END,
           CASE WHEN transaction_type = 'CALL' AND transaction_amount < 0 THEN 'wrong_sign'
                WHEN transaction_type = 'DISTRIBUTION' AND transaction_amount > 0 THEN 'wrong_sign' END
       ), '') AS warnings
FROM stage_fund_events
