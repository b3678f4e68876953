SELECT a.*,
       CASE WHEN b.existed IS NULL THEN 'inserted'
            WHEN a.company_name IS DISTINCT FROM b.company_name
              OR a.valuation_amount IS DISTINCT FROM b.valuation_amount THEN 'updated'
            ELSE 'unchanged' END AS change
FROM valuations_of(all_company_events) a
LEFT JOIN (SELECT *, true AS existed FROM company_valuations) b
  ON a.fund_name IS NOT DISTINCT FROM b.fund_name AND a.company_id IS NOT DISTINCT FROM b.company_id
 AND a.valuation_date IS NOT DISTINCT FROM b.valuation_date
