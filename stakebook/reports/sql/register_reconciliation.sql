WITH listed AS (
    SELECT DISTINCT ON (name) *, count(*) OVER (PARTITION BY name) AS entries
    FROM (SELECT upper(trim(fund_name, ' ')) AS name, fund_id, fund_size, sector FROM fund_register)
    WHERE name <> ''
    ORDER BY fund_id
)
SELECT coalesce(f.fund_name, name) AS fund_name, fund_id, coalesce(entries, 0) AS register_entries,
       fund_size::decimal(38, 0) AS register_size, fund_size_latest AS extract_size,
       l.sector AS register_sector, f.sector AS extract_sector,
       CASE WHEN name IS NULL THEN 'extract_only'
            WHEN fund_key IS NULL THEN 'register_only'
            WHEN fund_size IS DISTINCT FROM f.fund_size_latest OR l.sector IS DISTINCT FROM f.sector THEN 'differs'
            ELSE 'same' END AS status
FROM known_funds f
FULL JOIN listed l ON name = f.fund_name
