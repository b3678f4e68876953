-- Template: the fund NAV fact from staged fund events.
SELECT DISTINCT ON (fund_name, valuation_date_anchor, nav)
       coalesce(md5(fund_name), '_UNKNOWN') AS fund_key,
       md5(nav_date::varchar) AS nav_date_key,
       if(year(valuation_date_anchor) >= 2020, md5(valuation_date_anchor::varchar), '_UNKNOWN')
           AS valuation_date_anchor_key,
       fund_name, nav_date, valuation_date_anchor, nav
FROM daily_nav_of($1)
ORDER BY nav_date
