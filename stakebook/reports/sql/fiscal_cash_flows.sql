SELECT *, sum(net_flow) OVER (PARTITION BY fund_name, fiscal_year ORDER BY fiscal_quarter) AS net_flow_ytd
FROM (
    SELECT fund_name, fiscal_year, fiscal_quarter, sum(COLUMNS(['called', 'distributed', 'net_flow'])),
           sum(flow_count)::bigint AS flow_count, sum(if(is_business_day, 0, flow_count))::bigint AS non_business_flows
    FROM fund_net_flows
    JOIN dim_date_fiscal ON date = flow_date
    GROUP BY 1, 2, 3
)
