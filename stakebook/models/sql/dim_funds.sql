SELECT md5(upper(e.fund_name)) AS fund_key, upper(e.fund_name) AS fund_name, max(fund_size) AS fund_size_latest,
       max(COLUMNS(['sector', 'country', 'region']))
FROM stage_fund_events e
WHERE e.fund_name IS NOT NULL
GROUP BY 1, 2
UNION ALL BY NAME
SELECT '_UNKNOWN' AS fund_key, 'UNKNOWN' AS fund_name
