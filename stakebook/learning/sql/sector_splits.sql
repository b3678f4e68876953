-- The companies for which a sector is predicted, and the part that each plays in learning.
SELECT company_id,
       CASE WHEN nullif(sector, 'N/A') IS NULL THEN 'missing' WHEN company_key < '3' THEN 'test' ELSE 'train' END
           AS split,
       nullif(sector, 'N/A') AS known_sector
FROM known_companies
WHERE company_id <> '0'
