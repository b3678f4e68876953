SELECT fund_name, group_id, nav_date, country, region, count(*) AS id_count, sum(company_nav) AS company_nav,
       NOT EXISTS (SELECT 1 FROM fact_company_nav_scaled old
                   WHERE old.fund_name = f.fund_name AND old.nav_date = f.nav_date) AS recovered
FROM scaled_fact_of(repaired_report_lines) f
LEFT JOIN company_identity_groups USING (company_id)
LEFT JOIN standardize_geography ON entity = 'company' AND entity_id = group_id
GROUP BY 1, 2, 3, 4, 5
