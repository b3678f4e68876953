WITH lines AS (
    SELECT nav_date,
           CASE WHEN grouping(sector) = 0 THEN 'sector' WHEN grouping(country) = 0 THEN 'country'
                WHEN grouping(region) = 0 THEN 'region' ELSE 'total' END AS level,
           region, country, sector, sum(company_nav) AS exposure,
           count(DISTINCT fund_key) AS fund_count, count(DISTINCT company_key) AS company_count
    FROM fact_company_nav_scaled
    JOIN dim_company USING (company_key)
    WHERE company_nav IS NOT NULL AND quarter(nav_date) <> quarter(nav_date + 1)
    GROUP BY nav_date, GROUPING SETS ((), (region), (region, country), (sector))
)
SELECT l.*, l.exposure::double / nullif(t.exposure, 0)::double AS share
FROM lines l
JOIN lines t ON t.nav_date = l.nav_date AND t.level = 'total'
