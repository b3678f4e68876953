WITH members AS (
    SELECT 'fund' AS entity, fund_name AS entity_id, country, region FROM known_funds
    UNION ALL
    SELECT 'company', company_id, country, region FROM known_companies
),
matched AS (
    SELECT m.*, min(s.country) AS listed_country, max(s.region) AS listed_region,
           CASE WHEN m.country IS NULL OR upper(m.country) = 'N/A' THEN 'missing'
                WHEN count(s.country) = 0 THEN 'unlisted'
                WHEN count(DISTINCT s.country) > 1 THEN 'ambiguous'
                ELSE 'mapped' END AS status
    FROM members m
    LEFT JOIN country_spellings s ON upper(trim(spelling, ' ')) = upper(m.country)
    GROUP BY m.entity, m.entity_id, m.country, m.region
)
SELECT entity, entity_id, m.country AS reported_country, if(status = 'mapped', listed_country, m.country) AS country,
       if(status = 'mapped', listed_region, m.region) AS region, status
FROM matched m
