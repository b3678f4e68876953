WITH totals AS (
    SELECT event_id, received_at, f.fund_name, fund_size_latest AS fund_size, transaction_amount AS amount,
           (SELECT coalesce(sum(e.transaction_amount), 0) FROM stage_fund_events e
            WHERE upper(e.fund_name) = f.fund_name AND e.transaction_type = 'COMMITMENT')
               + sum(transaction_amount) OVER (PARTITION BY f.fund_name ORDER BY received_at, event_id) AS total
    FROM fund_messages m
    JOIN known_funds f ON f.fund_name = upper(m.fund_name)
    WHERE transaction_type = 'COMMITMENT' AND transaction_amount IS NOT NULL AND fund_size_latest > 0
)
SELECT event_id, received_at, fund_name, fund_size, total - amount AS committed_before, total AS committed_after
FROM totals
WHERE ceil(total - amount) <= fund_size AND ceil(total) > fund_size
