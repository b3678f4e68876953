SELECT s.fund_name, s.nav_date, count(*) AS company_count, nav AS fund_nav,
       sum(s.company_nav) AS scaled_nav, sum(o.company_nav) AS owned_nav, nav - owned_nav AS residual,
       max(abs(s.company_nav::decimal(38, 2) - o.company_nav)) AS largest_company_gap
FROM fact_company_nav_scaled s
JOIN fact_fund_nav n ON n.fund_name = s.fund_name AND n.nav_date = s.nav_date
LEFT JOIN company_nav_asof o
  ON o.fund_name = s.fund_name AND o.nav_date = s.nav_date AND o.company_id IS NOT DISTINCT FROM s.company_id
GROUP BY s.fund_name, s.nav_date, nav
