SELECT a.fund_name, a.nav_date AS quarter_end, if(b.nav_date IS NULL, 'added', 'changed') AS change,
       b.nav AS reported_nav, a.nav AS restated_nav, a.nav - b.nav AS difference
FROM daily_nav_of(all_fund_events) a
LEFT JOIN fund_nav_daily b ON a.fund_name = b.fund_name AND a.nav_date = b.nav_date
WHERE a.fund_name IS NOT NULL AND year(a.nav_date) <= 2024 AND quarter(a.nav_date) <> quarter(a.nav_date + 1)
  AND (b.nav_date IS NULL OR a.nav IS DISTINCT FROM b.nav)
