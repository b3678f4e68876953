WITH multiples AS (
    SELECT n.fund_name, year(min(transaction_date) FILTER (transaction_type = 'COMMITMENT'))::int AS vintage,
           coalesce(sum(transaction_amount) FILTER (transaction_type = 'COMMITMENT'), 0) AS committed,
           coalesce(sum(transaction_amount) FILTER (transaction_type = 'CALL'), 0) AS paid_in,
           -coalesce(sum(transaction_amount) FILTER (transaction_type = 'DISTRIBUTION'), 0) AS paid_out,
           committed - paid_in AS unfunded, nav,
           if(paid_in > 0, (paid_out * 100)::double / (paid_in * 100)::double, NULL) AS realized_multiple,
           if(paid_in > 0, ((paid_out + nav) * 100)::double / (paid_in * 100)::double, NULL) AS total_multiple
    FROM fund_nav_current n
    LEFT JOIN stage_fund_events e ON upper(e.fund_name) = n.fund_name AND transaction_date <= DATE '2024-12-31'
    GROUP BY n.fund_name, nav
)
SELECT *,
       CASE WHEN vintage IS NOT NULL AND total_multiple IS NOT NULL THEN
           1 + (SELECT count(*) FROM multiples o WHERE o.vintage = m.vintage AND o.total_multiple > m.total_multiple)
       END AS vintage_rank
FROM multiples m
