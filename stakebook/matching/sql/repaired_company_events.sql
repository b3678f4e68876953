SELECT e.* REPLACE (coalesce(suggested_name, e.fund_name) AS fund_name)
FROM stage_company_events e
LEFT JOIN match_orphan_funds o ON o.fund_name = upper(e.fund_name) AND candidate_count = 1
