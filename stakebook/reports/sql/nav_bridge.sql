SELECT c.fund_name, c.nav_date AS quarter_end, if(o.nav_date IS NULL, 0, o.nav) AS opening_nav,
       coalesce(f.called, 0) AS called, coalesce(f.distributed, 0) AS distributed,
       c.nav - opening_nav - coalesce(f.called + f.distributed, 0) AS revaluation, c.nav AS closing_nav
FROM fund_nav_daily c
LEFT JOIN fund_nav_daily o ON o.fund_name = c.fund_name AND o.nav_date = date_trunc('quarter', c.nav_date)::date - 1
LEFT JOIN (SELECT fund_name, date_trunc('quarter', flow_date) AS quarter, sum(COLUMNS(['called', 'distributed']))
           FROM fund_net_flows GROUP BY 1, 2) f
  ON f.fund_name = c.fund_name AND f.quarter = date_trunc('quarter', c.nav_date)
WHERE quarter(c.nav_date) <> quarter(c.nav_date + 1)
