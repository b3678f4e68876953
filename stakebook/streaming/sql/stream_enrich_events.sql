WITH named AS (
    SELECT m.* EXCLUDE (fund_name, sector, country, region), r.fund_id IS NOT NULL AS in_register,
           nullif(upper(trim(if(in_register, r.fund_name, m.fund_name), ' ')), '') AS fund_name,
           r.sector, r.country, r.region
    FROM fund_messages m
    LEFT JOIN fund_register r ON r.fund_id = m.fund_id
)
SELECT event_id, received_at, fund_id, in_register, coalesce(COLUMNS(['fund_key', 'date_key']), '_UNKNOWN'),
       fund_name, transaction_type, transaction_index, transaction_date, transaction_amount,
       n.sector, n.country, n.region
FROM named n
LEFT JOIN known_funds USING (fund_name)
LEFT JOIN dim_date ON date = transaction_date
