SELECT *, total_nav - lag(total_nav) OVER (PARTITION BY sector ORDER BY nav_date) AS day_change
FROM (
    SELECT sector, nav_date, count(*) AS fund_count, count(*) - count(nav) AS unvalued_funds,
           coalesce(sum(nav), 0) AS total_nav
    FROM fund_nav_daily
    JOIN known_funds USING (fund_name)
    GROUP BY 1, 2
)
