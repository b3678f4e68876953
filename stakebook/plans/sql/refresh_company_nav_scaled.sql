SELECT f.*,
       CASE WHEN old.nav_date IS NULL THEN 'inserted'
            WHEN (f.company_name, f.valuation_amount, f.company_nav, f.is_current_company) IS DISTINCT
                 FROM (old.company_name, old.valuation_amount, old.company_nav, old.is_current_company) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM scaled_fact_of(all_report_lines) f
LEFT JOIN fact_company_nav_scaled old USING (fund_key, company_key, nav_date)
