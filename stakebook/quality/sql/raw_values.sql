-- Every value of both extracts, one per row.
SELECT 'fund_extract' AS dataset, *
FROM fund_extract UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'company_extract', *
FROM company_extract UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
